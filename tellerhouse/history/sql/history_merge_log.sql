-- What each run's merge did to each history.
SELECT *, (sum(added + returned - deleted) OVER (PARTITION BY dimension ORDER BY run_ts))::BIGINT AS live_keys
FROM (
    SELECT dimension, run_ts,
           count(*) FILTER (kind = 'added') AS added, count(*) FILTER (kind = 'changed') AS changed,
           count(*) FILTER (kind = 'deleted') AS deleted, count(*) FILTER (kind = 'returned') AS returned
    FROM dimension_versions GROUP BY ALL
)
