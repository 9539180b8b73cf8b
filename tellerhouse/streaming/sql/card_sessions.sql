-- Each card's longest sequences of transactions at most half an hour apart.
WITH breaks AS (
    SELECT *, date_diff('second', lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date), trans_date) AS gap
    FROM fact_transactions
)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end, count(*) AS transactions,
       count(*) FILTER (oper_result = 'REJECT') AS rejects, sum(amt)::DECIMAL(28, 2) AS total_amt
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY card_num ORDER BY trans_date) AS session FROM breaks)
GROUP BY card_num, session
