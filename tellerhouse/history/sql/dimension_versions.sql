-- The versions of all four histories, each with what kind of change it is.
SELECT *,
       CASE WHEN lag(deleted_flg) OVER in_order IS NULL THEN 'added'
            WHEN deleted_flg = 'Y' THEN 'deleted'
            WHEN lag(deleted_flg) OVER in_order = 'Y' THEN 'returned' ELSE 'changed' END AS kind
FROM (
    SELECT 'clients' AS dimension, client_id AS key, effective_from, deleted_flg, run_ts FROM client_history
    UNION ALL SELECT 'accounts', account_num, effective_from, deleted_flg, run_ts FROM account_history
    UNION ALL SELECT 'cards', card_num, effective_from, deleted_flg, run_ts FROM card_history
    UNION ALL SELECT 'terminals', terminal_id, effective_from, deleted_flg, run_ts FROM terminal_history
)
WINDOW in_order AS (PARTITION BY dimension, key ORDER BY effective_from)
