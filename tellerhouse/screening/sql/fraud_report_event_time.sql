-- The fraud report by what was in force at each transaction: the versions that began last before it.
SELECT * FROM (
    SELECT trans_id, trans_date AS event_dt, c.passport_num AS passport,
           concat(first_name, ' ', last_name, ' ', patronymic) AS fio, phone,
           CASE WHEN passport_valid_to < trans_date OR entry_dt <= trans_date THEN 1
                WHEN valid_to < trans_date THEN 2 END AS event_type,
           (FROM report_time) AS report_dt
    FROM fact_transactions t
    ASOF JOIN card_history k ON k.card_num = t.card_num AND trans_date >= k.effective_from
    ASOF JOIN account_history a ON a.account_num = k.account_num AND trans_date >= a.effective_from
    ASOF JOIN client_history c ON client_id = client AND trans_date >= c.effective_from
    LEFT JOIN fact_blacklist b ON b.passport_num = c.passport_num
    WHERE 'Y' NOT IN (k.deleted_flg, a.deleted_flg, c.deleted_flg) AND trans_date <= k.effective_to
)
WHERE event_type IS NOT NULL
