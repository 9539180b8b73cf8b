-- How many keys each dimension gained, changed and lost per day.
SELECT *, (sum(added + returned - deleted) OVER (PARTITION BY dimension ORDER BY change_day))::BIGINT AS live_keys
FROM (
    SELECT dimension, effective_from::DATE AS change_day,
           count(*) FILTER (kind = 'added') AS added, count(*) FILTER (kind = 'changed') AS changed,
           count(*) FILTER (kind = 'deleted') AS deleted, count(*) FILTER (kind = 'returned') AS returned
    FROM dimension_versions GROUP BY ALL
)
