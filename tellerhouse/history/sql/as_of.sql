-- All accounts as they stood at the time of each run.
SELECT as_of_ts, account_num, valid_to, client, effective_from
FROM (SELECT DISTINCT run_ts AS as_of_ts FROM bank_accounts)
JOIN account_history ON as_of_ts BETWEEN effective_from AND effective_to AND deleted_flg = 'N'
