-- The rows of the newest extracts that changed after the inherited marks.
SELECT * FROM (
    SELECT source, raw_key, date_trunc('second', coalesce(update_dt, create_dt)) AS change_ts,
           (SELECT coalesce(max(max_update_dt), TIMESTAMP '1800-01-01')
            FROM load_marks WHERE schema_name = 'BANK' AND table_name = source) AS mark
    FROM (
        SELECT 'CLIENTS' AS source, client_id AS raw_key, create_dt, update_dt, run_ts FROM bank_clients
        UNION ALL SELECT 'ACCOUNTS', account, create_dt, update_dt, run_ts FROM bank_accounts
        UNION ALL SELECT 'CARDS', card_num, create_dt, update_dt, run_ts FROM bank_cards
    )
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY source)
)
WHERE change_ts > mark
