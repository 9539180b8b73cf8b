-- The invalid landed transactions as delivered.
SELECT * EXCLUDE (clean) FROM checked_transactions WHERE reason IS NOT NULL
