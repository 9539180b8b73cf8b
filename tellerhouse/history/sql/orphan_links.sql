-- Live cards without a live account, and live accounts without a live client.
WITH links AS (
    SELECT 'cards' AS dimension, card_num AS business_key, account_num AS parent_key,
           effective_from, effective_to, deleted_flg
    FROM card_history
    UNION ALL SELECT 'accounts', account_num, client, effective_from, effective_to, deleted_flg FROM account_history
),
parents AS (
    SELECT 'cards' AS dimension, account_num AS parent_key, effective_from, effective_to, deleted_flg
    FROM account_history
    UNION ALL SELECT 'accounts', client_id, effective_from, effective_to, deleted_flg FROM client_history
)
SELECT dimension, business_key, parent_key,
       CASE WHEN parent_key IS NULL THEN 'no_reference' WHEN p.deleted_flg = 'Y' THEN 'deleted'
            ELSE 'unknown' END AS cause
FROM (FROM links WHERE (FROM report_time) BETWEEN effective_from AND effective_to AND deleted_flg = 'N')
LEFT JOIN (FROM parents WHERE (FROM report_time) BETWEEN effective_from AND effective_to) p
    USING (dimension, parent_key)
WHERE p.deleted_flg IS DISTINCT FROM 'N'
