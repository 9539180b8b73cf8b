-- The fact with the terminal's version at the time. A first version also covers all earlier times.
SELECT t.*, terminal_type, terminal_city, lower(trim(terminal_city, ' ')) AS city,
       CASE deleted_flg WHEN 'N' THEN 'live' WHEN 'Y' THEN 'retired' ELSE 'unknown' END AS terminal_status
FROM fact_transactions t
LEFT JOIN (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY terminal_id ORDER BY effective_from) = 1
                   THEN TIMESTAMP '0001-01-01' ELSE effective_from END AS covers_from
    FROM terminal_history
) ON terminal_id = terminal AND trans_date BETWEEN covers_from AND effective_to
