-- Every landed transaction with its typed fields in `clean`, and the reason if it is invalid.
SELECT *,
       CASE WHEN clean.trans_id IS NULL THEN 'no_id'
            WHEN clean.trans_date IS NULL THEN 'bad_date'
            WHEN clean.amt IS NULL THEN 'bad_amount'
            WHEN clean.card_num IS NULL THEN 'no_card' END AS reason
FROM (
    SELECT *, {
        trans_id: nullif(left(transaction_id, 50), ''),
        trans_date: CASE WHEN strftime(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                              = transaction_date AND regexp_matches(transaction_date, '^[0-9]{4}-')
                              AND transaction_date >= '0001'
                         THEN try_cast(transaction_date AS TIMESTAMP) END,
        amt: CASE WHEN regexp_full_match(amount, '-?[0-9]+([.,][0-9]+)?')
                  THEN try_cast(try_cast(replace(amount, ',', '.') AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END,
        card_num: nullif(left(replace(card_num, ' ', ''), 50), ''),
        oper_type: nullif(left(oper_type, 50), ''),
        oper_result: nullif(left(oper_result, 30), ''),
        terminal: nullif(left(terminal, 50), '')
    } AS clean
    FROM transaction_feed
)
