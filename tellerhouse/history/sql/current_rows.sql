-- The present state of every client.
SELECT * EXCLUDE (effective_to, deleted_flg, run_ts) FROM client_history
WHERE effective_to = TIMESTAMP '9999-12-31' AND deleted_flg = 'N'
