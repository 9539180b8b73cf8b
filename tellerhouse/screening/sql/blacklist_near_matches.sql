-- Unlisted clients whose passport has the digits of a listed one.
SELECT client_id, c.passport_num, b.passport_num AS listed_passport, entry_dt
FROM current_rows c
JOIN fact_blacklist b
  ON regexp_replace(c.passport_num, '[^0-9]', '', 'g') = regexp_replace(b.passport_num, '[^0-9]', '', 'g')
WHERE regexp_matches(c.passport_num, '[0-9]') AND c.passport_num NOT IN (SELECT passport_num FROM fact_blacklist)
