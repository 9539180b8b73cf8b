-- Clients' old and new values per attribute.
SELECT client_id, effective_from AS changed_at, attribute, lag(value) OVER in_order AS old_value, value AS new_value
FROM (
    SELECT client_id, effective_from,
           unnest(['last_name', 'first_name', 'patronymic', 'passport_num', 'passport_valid_to', 'phone',
                   'deleted_flg']) AS attribute,
           unnest([last_name, first_name, patronymic, passport_num, strftime(passport_valid_to, '%Y-%m-%d %H:%M:%S'),
                   phone, deleted_flg]) AS value
    FROM client_history
)
WINDOW in_order AS (PARTITION BY client_id, attribute ORDER BY effective_from)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM value
