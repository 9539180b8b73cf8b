-- The clients for whom the warehouse and the newest extract disagree.
SELECT client_id,
       CASE WHEN max(effective_from) IS NULL THEN 'missing' WHEN max(run_ts) IS NULL THEN 'extra'
            ELSE 'differs' END AS finding,
       max(change_ts) AS source_change_ts, max(effective_from) AS effective_from
FROM (FROM clean_clients WHERE policy = 'expired' AND run_ts = (SELECT max(run_ts) FROM bank_clients)) s
FULL JOIN current_rows w USING (client_id)
GROUP BY client_id
HAVING NOT bool_or(
    (s.last_name, s.first_name, s.patronymic, s.passport_num, s.passport_valid_to, s.phone) IS NOT DISTINCT FROM
    (w.last_name, w.first_name, w.patronymic, w.passport_num, w.passport_valid_to, w.phone)
)
