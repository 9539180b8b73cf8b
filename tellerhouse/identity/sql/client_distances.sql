-- The least number of shared passports or phones between every two connected clients.
WITH RECURSIVE links AS (
    SELECT a.client_id AS one, b.client_id AS other FROM client_history a JOIN client_history b USING (passport_num)
    UNION SELECT a.client_id, b.client_id FROM client_history a JOIN client_history b USING (phone)
),
reached(origin, client_id, hops) USING KEY (origin, client_id) AS (
    SELECT DISTINCT client_id, client_id, 0 FROM client_history
    UNION ALL
    SELECT DISTINCT r.origin, other, r.hops + 1
    FROM reached r JOIN links ON one = r.client_id
    ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.client_id = other
)
SELECT * FROM reached
