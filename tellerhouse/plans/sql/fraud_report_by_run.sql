-- The fraud report that the daily runs leave behind.
SELECT * EXCLUDE (trans_id) FROM screened_by_run
