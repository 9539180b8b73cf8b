-- The cards whose passport or account expires within 30 days.
SELECT *, (SELECT count(*) FROM fact_transactions t WHERE t.card_num = d.card_num) AS transactions
FROM (
    SELECT card_num, 'passport' AS document, passport_valid_to AS expires_at, client_id, phone FROM card_owners
    UNION ALL SELECT card_num, 'account', account_valid_to, client_id, phone FROM card_owners
) d
WHERE expires_at BETWEEN (FROM report_time) AND (FROM report_time) + INTERVAL 30 DAYS
