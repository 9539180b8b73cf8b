-- The inherited marks, raised to what the inputs justify.
SELECT schema_name, table_name, coalesce(max(max_update_dt), TIMESTAMP '1899-01-01') AS max_update_dt
FROM (
    SELECT * FROM load_marks
    UNION ALL SELECT 'BANK', 'CLIENTS', max(change_ts) FROM stage_clients
    UNION ALL SELECT 'BANK', 'ACCOUNTS', max(change_ts) FROM stage_accounts
    UNION ALL SELECT 'BANK', 'CARDS', max(change_ts) FROM stage_cards
    UNION ALL SELECT 'DWH', 'TERMINALS', max(run_ts) FROM terminal_feed
    UNION ALL SELECT 'DWH', 'PSSPRT_BLCKLST', max(listed_on) FROM checked_listings WHERE passport_num <> ''
    UNION ALL SELECT 'DWH', 'REPORT', max(event_dt) FROM fraud_report
)
GROUP BY ALL
