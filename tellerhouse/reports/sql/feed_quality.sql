-- Each run's control totals for the transaction feed.
SELECT run_ts,
       count(*) FILTER (NOT is_fact) AS delivered,
       count(reason) AS rejected,
       count(*) FILTER (NOT is_fact AND reason IS NULL) - count(*) FILTER (is_fact) AS repeated,
       count(*) FILTER (is_fact) AS loaded,
       count(*) FILTER (trans_date + INTERVAL 24 HOURS <= run_ts) AS late,
       count(*) FILTER (trans_date > run_ts) AS ahead,
       coalesce(sum(amt), 0)::DECIMAL(28, 2) AS loaded_amt
FROM (
    SELECT run_ts, reason, false AS is_fact FROM checked_transactions
    UNION ALL BY NAME SELECT run_ts, trans_date, amt, true AS is_fact FROM fact_transactions
)
GROUP BY run_ts
