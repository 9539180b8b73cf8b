-- Transactions that follow one in another city within an hour.
SELECT trans_id, card_num, trans_date, terminal_city,
       lag(trans_id) OVER card AS prev_trans_id, lag(terminal_city) OVER card AS prev_city,
       date_diff('second', lag(trans_date) OVER card, trans_date) AS gap_seconds, 3 AS event_type
FROM located_transactions WHERE terminal_city IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
QUALIFY gap_seconds <= 3600 AND city <> lag(city) OVER card
