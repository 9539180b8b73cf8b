-- The accounts whose inherited history is damaged.
WITH counted AS (
    SELECT *, count(*) AS copies, effective_to < effective_from AS inverted
    FROM legacy_account_hist WHERE account_num IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, max(effective_to) OVER (
        PARTITION BY account_num, inverted ORDER BY effective_from, effective_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_to
    FROM counted
)
SELECT account_num, sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (inverted) AS inverted_rows,
       count(*) FILTER (NOT inverted AND effective_to = TIMESTAMP '9999-12-31') AS open_rows,
       count(*) FILTER (NOT inverted AND effective_from <= covered_to) AS overlap_rows,
       count(*) FILTER (NOT inverted AND effective_from > covered_to + INTERVAL 1 SECOND) AS gap_rows
FROM compared GROUP BY account_num
HAVING open_rows <> 1 OR greatest(repeated_rows, inverted_rows, overlap_rows, gap_rows) > 0
