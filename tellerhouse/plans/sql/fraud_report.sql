-- One row per flagged transaction.
SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, event_type, (FROM report_time) AS report_dt
FROM screened_transactions WHERE event_type IS NOT NULL
