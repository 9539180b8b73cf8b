-- Each rule's alerts per run, held against the analysts' newest verdicts.
WITH labels AS (
    SELECT transaction_id AS trans_id, is_fraud AS label FROM review_labels WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_ts DESC, is_fraud DESC) = 1
),
single_alerts AS (
    SELECT 'expired_passport' AS rule, trans_id FROM screened_transactions WHERE expired_passport
    UNION SELECT 'blacklisted_passport', trans_id FROM screened_transactions WHERE blacklisted_passport
    UNION SELECT 'expired_account', trans_id FROM screened_transactions WHERE expired_account
    UNION SELECT 'city_hop', trans_id FROM fraud_city_hop
    UNION SELECT 'amount_guessing', trans_id FROM fraud_amount_guessing
),
alerts AS (SELECT *, true AS alert FROM single_alerts UNION SELECT 'any_rule', trans_id, true FROM single_alerts),
trials AS (
    SELECT run_ts, trans_id, unnest([
        'expired_passport', 'blacklisted_passport', 'expired_account', 'city_hop', 'amount_guessing', 'any_rule'
    ]) AS rule
    FROM fact_transactions
)
SELECT run_ts, rule, count(alert) AS flagged,
       count(alert) FILTER (label = 1) AS confirmed, count(alert) FILTER (label = 0) AS cleared,
       count(*) FILTER (label = 1 AND alert IS NULL) AS missed,
       confirmed / nullif(confirmed + cleared, 0) AS hit_rate, confirmed / nullif(confirmed + missed, 0) AS recall
FROM trials LEFT JOIN alerts USING (rule, trans_id) LEFT JOIN labels USING (trans_id)
GROUP BY run_ts, rule
