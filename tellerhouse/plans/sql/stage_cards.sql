-- Each run's new and changed cards.
SELECT * FROM clean_cards this
WHERE change_ts > (
    SELECT greatest(max(change_ts), TIMESTAMP '1800-01-01') FROM clean_cards WHERE run_ts < this.run_ts
)
QUALIFY row_number() OVER (
    PARTITION BY run_ts, card_num, change_ts ORDER BY account_num DESC, create_dt DESC, update_dt DESC
) = 1
