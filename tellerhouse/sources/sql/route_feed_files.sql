-- Files and bytes per run and feed.
WITH routed AS (
    SELECT run_ts, octet_length(file_bytes) AS size,
           CASE left(file_name, 8) WHEN 'transact' THEN 'transactions' WHEN 'terminal' THEN 'terminals'
                                   WHEN 'passport' THEN 'blacklist' ELSE 'other' END AS feed
    FROM drop_files
)
SELECT run_ts, feed, count(size) AS files, coalesce(sum(size), 0)::BIGINT AS total_bytes,
       count(size) = 0 AND feed <> 'other' AS missing
FROM (SELECT DISTINCT run_ts, unnest(['transactions', 'terminals', 'blacklist', 'other']) AS feed FROM routed)
LEFT JOIN routed USING (run_ts, feed)
GROUP BY run_ts, feed
