-- The fraud report with all four event types; the lowest that applies wins.
SELECT * FROM (
    SELECT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone,
           CASE WHEN event_type IS NOT NULL THEN event_type
                WHEN trans_id IN (SELECT trans_id FROM fraud_city_hop) THEN 3
                WHEN trans_id IN (SELECT trans_id FROM fraud_amount_guessing) THEN 4 END AS event_type,
           (FROM report_time) AS report_dt
    FROM screened_transactions
)
WHERE event_type IS NOT NULL
