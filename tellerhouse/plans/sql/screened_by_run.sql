-- Each transaction screened at its run, by the newest versions that had arrived and begun by then.
WITH runs AS (SELECT DISTINCT run_ts AS report_dt FROM fact_transactions),
cards AS (
    SELECT * FROM runs JOIN card_history ON run_ts <= report_dt AND effective_from <= report_dt
    QUALIFY row_number() OVER (PARTITION BY report_dt, card_num ORDER BY effective_from DESC) = 1
),
accounts AS (
    SELECT * FROM runs JOIN account_history ON run_ts <= report_dt AND effective_from <= report_dt
    QUALIFY row_number() OVER (PARTITION BY report_dt, account_num ORDER BY effective_from DESC) = 1
),
clients AS (
    SELECT * FROM runs JOIN client_history ON run_ts <= report_dt AND effective_from <= report_dt
    QUALIFY row_number() OVER (PARTITION BY report_dt, client_id ORDER BY effective_from DESC) = 1
)
SELECT trans_id, trans_date AS event_dt, c.passport_num AS passport,
       concat(first_name, ' ', last_name, ' ', patronymic) AS fio, phone,
       CASE WHEN passport_valid_to < t.run_ts OR b.run_ts <= t.run_ts THEN 1
            WHEN valid_to < t.run_ts THEN 2 END AS event_type,
       t.run_ts AS report_dt
FROM fact_transactions t
JOIN cards k ON k.report_dt = t.run_ts AND k.card_num = t.card_num AND k.deleted_flg = 'N'
JOIN accounts a ON a.report_dt = t.run_ts AND a.account_num = k.account_num AND a.deleted_flg = 'N'
JOIN clients c ON c.report_dt = t.run_ts AND c.client_id = a.client AND c.deleted_flg = 'N'
LEFT JOIN fact_blacklist b ON b.passport_num = c.passport_num
WHERE event_type IS NOT NULL
