-- Each run's new and changed clients.
SELECT * EXCLUDE (policy) FROM client_changes WHERE policy = 'expired'
