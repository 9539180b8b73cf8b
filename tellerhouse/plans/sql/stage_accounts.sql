-- Each run's new and changed accounts.
SELECT * EXCLUDE (policy) FROM account_changes WHERE policy = 'expired'
