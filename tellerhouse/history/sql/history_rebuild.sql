-- The account history that all extracts give without marks.
WITH winners AS (
    SELECT * FROM clean_accounts WHERE policy = 'expired' AND change_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_num, change_ts
        ORDER BY run_ts DESC, valid_to DESC, client DESC, create_dt DESC, update_dt DESC
    ) = 1
),
changes AS (
    SELECT * FROM winners
    QUALIFY (valid_to, client) IS DISTINCT FROM
            lag((valid_to, client)) OVER (PARTITION BY account_num ORDER BY change_ts)
)
SELECT account_num, valid_to, client,
       CASE WHEN row_number() OVER in_order = 1 AND update_dt < change_ts THEN update_dt
            ELSE change_ts END AS effective_from,
       strftime(coalesce(lead(change_ts) OVER in_order - INTERVAL 1 SECOND, TIMESTAMP '9999-12-31'),
                '%Y-%m-%d %H:%M:%S') AS effective_to,
       'N' AS deleted_flg
FROM changes
WINDOW in_order AS (PARTITION BY account_num ORDER BY change_ts)
