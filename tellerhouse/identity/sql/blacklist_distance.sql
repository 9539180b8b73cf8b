-- How many links separate each client from the nearest holder of a listed passport.
SELECT client_id, hops, origin AS nearest_listed FROM client_distances
WHERE origin IN (SELECT client_id FROM client_history JOIN fact_blacklist USING (passport_num))
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, origin) = 1
