-- Turnover by day, city and terminal type, with subtotals.
SELECT depth,
       CASE WHEN depth >= 1 THEN trans_date::DATE END AS trans_day,
       CASE WHEN depth >= 2 THEN coalesce(t.terminal_city, 'UNKNOWN') END AS terminal_city,
       CASE WHEN depth >= 3 THEN coalesce(t.terminal_type, 'UNKNOWN') END AS terminal_type,
       count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
       count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amt
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM located_transactions) t
GROUP BY ALL
