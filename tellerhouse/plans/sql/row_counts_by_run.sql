-- The size of each table after each run. Every key of a history has exactly one open version.
WITH runs AS (
    SELECT run_ts FROM transaction_feed UNION SELECT run_ts FROM terminal_feed UNION SELECT run_ts FROM blacklist_feed
    UNION SELECT run_ts FROM bank_clients UNION SELECT run_ts FROM bank_accounts UNION SELECT run_ts FROM bank_cards
),
stored AS (
    SELECT 'dim_' || dimension AS table_name, run_ts AS written, key FROM dimension_versions
    UNION ALL SELECT 'fact_transactions', run_ts, NULL FROM fact_transactions
    UNION ALL SELECT 'fact_blacklist', run_ts, NULL FROM fact_blacklist
    UNION ALL SELECT 'fraud_report', report_dt, NULL FROM fraud_report_by_run
)
SELECT run_ts, wanted.table_name, count(written) AS row_count,
       CASE WHEN wanted.table_name LIKE 'dim%' THEN count(DISTINCT key) END AS open_rows
FROM (
    SELECT run_ts, unnest(['fact_transactions', 'fact_blacklist', 'dim_clients', 'dim_accounts', 'dim_cards',
                           'dim_terminals', 'fraud_report']) AS table_name
    FROM runs
) wanted
LEFT JOIN stored ON stored.table_name = wanted.table_name AND written <= run_ts
GROUP BY run_ts, wanted.table_name
