-- The client rows that changed after everything that earlier runs held, under both policies.
SELECT * FROM clean_clients this
WHERE change_ts > (
    SELECT greatest(max(change_ts), TIMESTAMP '1800-01-01') FROM clean_clients WHERE run_ts < this.run_ts
)
QUALIFY row_number() OVER (
    PARTITION BY policy, run_ts, client_id, change_ts
    ORDER BY last_name DESC, first_name DESC, patronymic DESC, date_of_birth DESC, passport_num DESC,
             passport_valid_to DESC, phone DESC, create_dt DESC, update_dt DESC
) = 1
