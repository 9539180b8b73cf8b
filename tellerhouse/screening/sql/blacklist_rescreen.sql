-- Transactions on listed passports that were loaded before the listing arrived.
SELECT trans_id, trans_date, client_id, passport_num, entry_dt, t.run_ts AS loaded_ts, b.run_ts AS listed_ts
FROM fact_transactions t JOIN card_owners USING (card_num) JOIN fact_blacklist b USING (passport_num)
WHERE entry_dt <= trans_date AND b.run_ts > t.run_ts
