-- The events after the inherited report mark.
SELECT * FROM fraud_report
WHERE event_dt > (
    SELECT coalesce(max(max_update_dt), TIMESTAMP '1800-01-01')
    FROM load_marks WHERE schema_name = 'DWH' AND table_name = 'REPORT'
)
