-- Transactions that their daily run judged otherwise, or laid on another person, than hindsight does.
SELECT trans_id, event_dt,
       CASE WHEN daily.event_type IS NULL THEN 'missed' WHEN hindsight.event_type IS NULL THEN 'withdrawn'
            WHEN daily.passport IS DISTINCT FROM hindsight.passport OR daily.fio IS DISTINCT FROM hindsight.fio
            THEN 'reassigned'
            WHEN daily.event_type <> hindsight.event_type THEN 'retyped' END AS correction,
       daily.event_type AS reported_type, hindsight.event_type AS actual_type,
       daily.passport AS reported_passport, hindsight.passport AS actual_passport,
       daily.fio AS reported_fio, hindsight.fio AS actual_fio
FROM screened_by_run daily FULL JOIN fraud_report_event_time hindsight USING (trans_id, event_dt)
WHERE correction IS NOT NULL
