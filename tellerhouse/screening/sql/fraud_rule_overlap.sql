-- How often each combination of rules fires.
SELECT expired_passport, blacklisted_passport, expired_account,
       count(*) AS transactions, count(DISTINCT card_num) AS cards, sum(amt)::DECIMAL(28, 2) AS total_amt
FROM screened_transactions GROUP BY ALL
