-- Pairs of current clients with equal birth date and first name and nearly equal last names.
-- DuckDB's levenshtein counts bytes, so the one edit is searched for position by position.
WITH people AS (
    SELECT client_id, passport_num, date_of_birth,
           lower(trim(first_name, ' ')) AS first_name, lower(trim(last_name, ' ')) AS name
    FROM current_rows WHERE last_name IS NOT NULL
)
SELECT a.client_id AS client_a, b.client_id AS client_b, (a.name <> b.name)::INTEGER AS name_distance,
       coalesce(a.passport_num = b.passport_num, false) AS same_passport
FROM people a JOIN people b USING (date_of_birth, first_name)
WHERE a.client_id < b.client_id AND list_bool_or([
    left(a.name, i) = left(b.name, i)
    AND (substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
         OR substr(a.name, i + 1) = substr(b.name, i + 2))
    FOR i IN range(length(a.name) + 1)
])
