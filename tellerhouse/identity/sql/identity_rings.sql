-- Every client with the least client, and the number of clients, that it is connected to.
SELECT client_id, min(origin) AS ring_id, count(*) AS ring_size FROM client_distances GROUP BY client_id
