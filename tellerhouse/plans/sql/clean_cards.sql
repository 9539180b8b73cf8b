-- Every card row with a key, cleaned.
SELECT run_ts,
       date_trunc('second', coalesce(raw.update_dt, raw.create_dt)) AS change_ts,
       left(replace(card_num, ' ', ''), 20) AS card_num,
       nullif(left(account, 20), '') AS account_num,
       coalesce(date_trunc('second', create_dt), TIMESTAMP '1900-01-01') AS create_dt,
       coalesce(date_trunc('second', update_dt), TIMESTAMP '1900-01-01') AS update_dt
FROM bank_cards raw
WHERE replace(raw.card_num, ' ', '') <> ''
