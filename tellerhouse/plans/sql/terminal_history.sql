-- The terminal history: every id is looked up in every list and compared with the list before.
WITH listed AS (
    SELECT * FROM (
        SELECT run_ts, left(terminal_id, 30) AS terminal_id,
               nullif(left(terminal_type, 50), '') AS terminal_type,
               nullif(left(terminal_city, 50), '') AS terminal_city,
               nullif(left(terminal_address, 100), '') AS terminal_address
        FROM terminal_feed WHERE terminal_id <> ''
    )
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, terminal_id ORDER BY terminal_type DESC, terminal_city DESC, terminal_address DESC
    ) = 1
),
states AS (
    SELECT terminal_id, run_ts, state, lag(state) OVER (PARTITION BY terminal_id ORDER BY run_ts) AS before
    FROM (SELECT * FROM (SELECT DISTINCT terminal_id FROM listed), (SELECT DISTINCT run_ts FROM listed))
    LEFT JOIN (
        SELECT terminal_id, run_ts, [terminal_type, terminal_city, terminal_address] AS state FROM listed
    ) USING (terminal_id, run_ts)
)
SELECT terminal_id,
       coalesce(state, before)[1] AS terminal_type,
       coalesce(state, before)[2] AS terminal_city,
       coalesce(state, before)[3] AS terminal_address,
       run_ts AS effective_from,
       coalesce(lead(run_ts) OVER (PARTITION BY terminal_id ORDER BY run_ts) - INTERVAL 1 SECOND,
                TIMESTAMP '9999-12-31') AS effective_to,
       CASE WHEN state IS NULL THEN 'Y' ELSE 'N' END AS deleted_flg,
       run_ts
FROM states WHERE state IS DISTINCT FROM before
