-- Transactions, declines and turnover per terminal and clock hour.
SELECT terminal, date_trunc('hour', trans_date) AS hour_start, count(*) AS transactions,
       count(*) FILTER (oper_result = 'REJECT') AS rejects,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amt
FROM fact_transactions WHERE terminal IS NOT NULL GROUP BY ALL
