-- Transactions of listed passports, dated by whichever of the two arrived later.
SELECT trans_id, trans_date, card_num, passport_num, entry_dt, greatest(t.run_ts, b.run_ts) AS alert_ts
FROM fact_transactions t JOIN card_owners USING (card_num) JOIN fact_blacklist b USING (passport_num)
