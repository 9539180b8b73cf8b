-- Successes after three quick declines with falling amounts.
SELECT trans_id, card_num, trans_date, amt,
       lag(trans_id, 3) OVER card AS first_trans_id, lag(amt, 3) OVER card AS first_amt, 4 AS event_type
FROM fact_transactions
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
QUALIFY oper_result = 'SUCCESS'
    AND lag(oper_result, 1) OVER card = 'REJECT' AND lag(amt, 1) OVER card > amt
    AND lag(oper_result, 2) OVER card = 'REJECT' AND lag(amt, 2) OVER card > lag(amt, 1) OVER card
    AND lag(oper_result, 3) OVER card = 'REJECT' AND lag(amt, 3) OVER card > lag(amt, 2) OVER card
    AND date_diff('second', lag(trans_date, 3) OVER card, trans_date) <= 1200
