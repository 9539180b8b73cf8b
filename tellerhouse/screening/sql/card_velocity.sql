-- Every transaction with its card's figures for the trailing hour.
SELECT trans_id, card_num, trans_date, count(*) OVER last_hour AS hour_count,
       count(*) FILTER (oper_result = 'REJECT') OVER last_hour AS hour_rejects,
       (sum(amt) OVER last_hour)::DECIMAL(28, 2) AS hour_amt
FROM fact_transactions
WINDOW last_hour AS (
    PARTITION BY card_num ORDER BY trans_date RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW
)
