-- The default time of the reports.
SELECT TIMESTAMP '2024-01-31 15:33:00' AS now
