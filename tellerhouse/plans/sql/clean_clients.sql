-- Every client row with a key, cleaned, once for each `policy` on missing expiries.
SELECT policy, run_ts,
       date_trunc('second', coalesce(raw.update_dt, raw.create_dt)) AS change_ts,
       left(client_id, 20) AS client_id,
       nullif(left(last_name, 100), '') AS last_name,
       nullif(left(first_name, 100), '') AS first_name,
       nullif(left(patronymic, 100), '') AS patronymic,
       date_trunc('second', date_of_birth) AS date_of_birth,
       nullif(left(passport_num, 15), '') AS passport_num,
       coalesce(date_trunc('second', passport_valid_to), missing_expiry) AS passport_valid_to,
       nullif(left(phone, 20), '') AS phone,
       coalesce(date_trunc('second', create_dt), TIMESTAMP '1900-01-01') AS create_dt,
       coalesce(date_trunc('second', update_dt), TIMESTAMP '1900-01-01') AS update_dt
FROM bank_clients raw, (VALUES ('expired', TIMESTAMP '1900-01-01'), ('valid', NULL)) policies(policy, missing_expiry)
WHERE client_id <> ''
