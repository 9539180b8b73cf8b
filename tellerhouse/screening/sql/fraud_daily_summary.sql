-- The fraud report by day and event type.
SELECT event_day, event_type, count(*) AS event_count, count(DISTINCT passport) AS passports,
       count(DISTINCT passport) FILTER (event_day = first_day) AS new_passports
FROM (
    SELECT *, event_dt::DATE AS event_day, min(event_dt::DATE) OVER (PARTITION BY passport, event_type) AS first_day
    FROM fraud_report
)
GROUP BY ALL
