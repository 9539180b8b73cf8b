-- Every account row with a key, cleaned, once for each `policy` on missing expiries.
SELECT policy, run_ts,
       date_trunc('second', coalesce(raw.update_dt, raw.create_dt)) AS change_ts,
       left(account, 20) AS account_num,
       coalesce(date_trunc('second', valid_to), missing_expiry) AS valid_to,
       nullif(left(client, 20), '') AS client,
       coalesce(date_trunc('second', create_dt), TIMESTAMP '1900-01-01') AS create_dt,
       coalesce(date_trunc('second', update_dt), TIMESTAMP '1900-01-01') AS update_dt
FROM bank_accounts raw, (VALUES ('expired', TIMESTAMP '1900-01-01'), ('valid', NULL)) policies(policy, missing_expiry)
WHERE account <> ''
