-- Every transaction with its card's owner, if any.
SELECT trans_id, trans_date, amt, card_num, account_num, account_valid_to, client_id, fio,
       passport_num, passport_valid_to, phone,
       coalesce(passport_num IN (SELECT passport_num FROM fact_blacklist), false) AS blacklisted
FROM fact_transactions LEFT JOIN card_owners USING (card_num)
