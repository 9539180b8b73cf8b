-- One case per flagged client.
SELECT client_id, fio, passport_num, phone,
       count(*) FILTER (event_type = 1) AS type1_count, count(*) FILTER (event_type = 2) AS type2_count,
       count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amt,
       min(trans_date) AS first_event_dt, max(trans_date) AS last_event_dt
FROM screened_transactions WHERE event_type IS NOT NULL GROUP BY ALL
