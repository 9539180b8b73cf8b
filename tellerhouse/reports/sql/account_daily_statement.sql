-- Daily inflow, outflow and running net per account.
SELECT *, (sum(inflow - outflow) OVER (PARTITION BY account_num ORDER BY trans_day))::DECIMAL(28, 2) AS running_net
FROM (
    SELECT account_num, trans_date::DATE AS trans_day, count(*) AS transactions,
           coalesce(sum(amt) FILTER (oper_type IN ('DEPOSIT', 'REFUND')), 0)::DECIMAL(28, 2) AS inflow,
           coalesce(sum(amt) FILTER (oper_type NOT IN ('DEPOSIT', 'REFUND')), 0)::DECIMAL(28, 2) AS outflow
    FROM fact_transactions JOIN card_history USING (card_num)
    WHERE trans_date BETWEEN effective_from AND effective_to AND deleted_flg = 'N' AND account_num IS NOT NULL
      AND oper_result = 'SUCCESS' AND oper_type IN ('DEPOSIT', 'REFUND', 'PURCHASE', 'WITHDRAWAL', 'TRANSFER')
    GROUP BY ALL
)
