-- The cards in use that have no owner, and where their chain breaks.
SELECT t.card_num,
       CASE WHEN k.deleted_flg IS DISTINCT FROM 'N' THEN 'card'
            WHEN a.deleted_flg IS DISTINCT FROM 'N' THEN 'account' ELSE 'client' END AS broken_link,
       CASE WHEN k.deleted_flg IS NULL THEN 'unknown' WHEN k.deleted_flg = 'Y' THEN 'deleted'
            WHEN k.account_num IS NULL THEN 'no_reference'
            WHEN a.deleted_flg IS NULL THEN 'unknown' WHEN a.deleted_flg = 'Y' THEN 'deleted'
            WHEN a.client IS NULL THEN 'no_reference'
            WHEN c.deleted_flg IS NULL THEN 'unknown' ELSE 'deleted' END AS cause,
       count(*) AS transactions, sum(amt)::DECIMAL(28, 2) AS total_amt, max(trans_date) AS last_trans_date
FROM fact_transactions t
LEFT JOIN (FROM card_history WHERE (FROM report_time) BETWEEN effective_from AND effective_to) k
       ON k.card_num = t.card_num
LEFT JOIN (FROM account_history WHERE (FROM report_time) BETWEEN effective_from AND effective_to) a
       ON a.account_num = k.account_num
LEFT JOIN (FROM client_history WHERE (FROM report_time) BETWEEN effective_from AND effective_to) c
       ON c.client_id = a.client
WHERE t.card_num NOT IN (SELECT card_num FROM card_owners)
GROUP BY ALL
