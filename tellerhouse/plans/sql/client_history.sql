-- The client history, with the run that wrote each version.
SELECT * EXCLUDE (policy) FROM client_versions WHERE policy = 'expired'
