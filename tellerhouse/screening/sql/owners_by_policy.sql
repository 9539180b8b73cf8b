-- The live chain from card to client at the report time, under both policies on missing expiries.
SELECT a.policy, card_num, a.account_num, valid_to AS account_valid_to, client_id,
       concat(first_name, ' ', last_name, ' ', patronymic) AS fio, passport_num, passport_valid_to, phone
FROM report_time
JOIN card_history k ON now BETWEEN k.effective_from AND k.effective_to
JOIN account_versions a ON now BETWEEN a.effective_from AND a.effective_to AND a.account_num = k.account_num
JOIN client_versions c ON now BETWEEN c.effective_from AND c.effective_to AND client_id = client AND c.policy = a.policy
WHERE 'Y' NOT IN (k.deleted_flg, a.deleted_flg, c.deleted_flg)
