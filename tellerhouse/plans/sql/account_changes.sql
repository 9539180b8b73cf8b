-- The account rows that changed after everything that earlier runs held, under both policies.
SELECT * FROM clean_accounts this
WHERE change_ts > (
    SELECT greatest(max(change_ts), TIMESTAMP '1800-01-01') FROM clean_accounts WHERE run_ts < this.run_ts
)
QUALIFY row_number() OVER (
    PARTITION BY policy, run_ts, account_num, change_ts
    ORDER BY valid_to DESC, client DESC, create_dt DESC, update_dt DESC
) = 1
