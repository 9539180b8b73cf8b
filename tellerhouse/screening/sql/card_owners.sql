-- Every live card with its account and client.
SELECT * EXCLUDE (policy) FROM owners_by_policy WHERE policy = 'expired'
