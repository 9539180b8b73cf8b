-- One row per transaction id: the earliest run's, and within it the least.
SELECT * FROM valid_transactions
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY run_ts, trans_date, amt, card_num, oper_type NULLS FIRST, oper_result NULLS FIRST, terminal NULLS FIRST
) = 1
