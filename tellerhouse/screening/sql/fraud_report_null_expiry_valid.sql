-- The fraud report where a missing expiry means "never".
SELECT * FROM (
    SELECT trans_date AS event_dt, passport_num AS passport, fio, phone,
           CASE WHEN passport_valid_to < now OR passport_num IN (SELECT passport_num FROM fact_blacklist) THEN 1
                WHEN account_valid_to < now THEN 2 END AS event_type,
           now AS report_dt
    FROM fact_transactions JOIN owners_by_policy USING (card_num) JOIN report_time ON policy = 'valid'
)
WHERE event_type IS NOT NULL
