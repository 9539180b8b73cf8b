-- Ten steps of PageRank over cards and terminals, restarting at flagged cards.
WITH RECURSIVE visits AS (
    SELECT DISTINCT 'c' || card_num AS card, 't' || terminal AS terminal
    FROM fact_transactions t WHERE t.terminal IS NOT NULL
),
edges AS (SELECT card AS node, terminal AS neighbour FROM visits UNION ALL SELECT terminal, card FROM visits),
nodes AS MATERIALIZED (
    SELECT node, degree, CASE WHEN seed THEN 1 / count(*) FILTER (seed) OVER () ELSE 0 END AS base
    FROM (
        SELECT node, count(*) AS degree,
               node IN (SELECT 'c' || card_num FROM screened_transactions WHERE event_type IS NOT NULL) AS seed
        FROM edges GROUP BY node
    )
),
scores AS (
    SELECT 0 AS step, node, degree, base AS score FROM nodes
    UNION ALL
    SELECT step + 1, n.node, n.degree, 0.15 * n.base + 0.85 * sum(score / s.degree)
    FROM scores s JOIN edges USING (node) JOIN nodes n ON n.node = neighbour
    WHERE step < 10 GROUP BY step, n.node, n.degree, n.base
)
SELECT substr(node, 2) AS terminal, degree AS cards, score AS risk FROM scores WHERE step = 10 AND node LIKE 't%'
