-- The three terminals with the most flagged transactions in each city.
SELECT city, row_number() OVER (PARTITION BY city ORDER BY flagged DESC, terminal)::INTEGER AS place,
       terminal, flagged, transactions
FROM (
    SELECT city, t.terminal, count(event_type) AS flagged, count(*) AS transactions
    FROM located_transactions t LEFT JOIN screened_transactions USING (trans_id)
    WHERE city IS NOT NULL GROUP BY ALL
)
WHERE flagged > 0
QUALIFY place <= 3
