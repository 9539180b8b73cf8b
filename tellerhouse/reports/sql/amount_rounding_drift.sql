-- Daily totals in cents and in whole units.
SELECT trans_date::DATE AS trans_day, count(*) AS transactions, sum(amt)::DECIMAL(28, 2) AS exact_amt,
       sum(round(amt))::DECIMAL(28, 2) AS whole_amt, (whole_amt - exact_amt)::DECIMAL(28, 2) AS drift
FROM fact_transactions GROUP BY trans_day
