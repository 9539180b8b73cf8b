-- The account history, with the run that wrote each version.
SELECT * EXCLUDE (policy) FROM account_versions WHERE policy = 'expired'
