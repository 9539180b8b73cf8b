-- The account history as it is exported.
SELECT * EXCLUDE (run_ts) REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to) FROM account_history
