-- The account history under both policies, with the run that wrote each version.
SELECT policy, account_num, valid_to, client, effective_from, effective_to, deleted_flg, v.run_ts
FROM replayed_versions v
JOIN account_changes ON history = 'accounts ' || policy AND key = account_num AND values_from = change_ts
