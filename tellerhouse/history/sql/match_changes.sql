-- What the newest account extract does to the history of the earlier ones.
WITH last_run AS (SELECT max(run_ts) FROM bank_accounts),
latest AS (
    SELECT * FROM account_history WHERE run_ts < (FROM last_run)
    QUALIFY row_number() OVER (PARTITION BY account_num ORDER BY effective_from DESC) = 1
),
incoming AS (
    SELECT * FROM stage_accounts WHERE run_ts = (FROM last_run)
    QUALIFY row_number() OVER (PARTITION BY account_num ORDER BY change_ts DESC) = 1
)
SELECT account_num,
       CASE WHEN effective_from IS NULL THEN 'new'
            WHEN change_ts <= effective_from THEN 'stale'
            WHEN deleted_flg = 'Y' THEN 'returned'
            WHEN i.valid_to <> l.valid_to OR i.client IS DISTINCT FROM l.client THEN 'changed'
            ELSE 'unchanged' END AS action,
       change_ts
FROM incoming i LEFT JOIN latest l USING (account_num)
UNION ALL
SELECT account_num, 'deleted', (FROM last_run) FROM latest
WHERE deleted_flg = 'N' AND effective_from < (FROM last_run)
  AND account_num NOT IN (SELECT account_num FROM clean_accounts WHERE run_ts = (FROM last_run))
