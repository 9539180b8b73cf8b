-- The valid landed transactions, repeats included.
SELECT clean.*, run_ts FROM checked_transactions WHERE reason IS NULL
