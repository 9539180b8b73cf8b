-- Every current client with the least client, and the number of clients, that duplicate pairs connect it to.
WITH RECURSIVE links AS (
    SELECT client_a AS one, client_b AS other FROM duplicate_clients
    UNION SELECT client_b, client_a FROM duplicate_clients
),
reached(client_id, origin) AS (
    SELECT client_id, client_id FROM current_rows
    UNION SELECT other, origin FROM reached JOIN links ON one = client_id
)
SELECT client_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY client_id
