-- Every transaction on an owned card, with the verdict of each rule.
SELECT *,
       passport_valid_to < (FROM report_time) AS expired_passport,
       coalesce(passport_num IN (SELECT passport_num FROM fact_blacklist), false) AS blacklisted_passport,
       account_valid_to < (FROM report_time) AS expired_account,
       CASE WHEN passport_valid_to < (FROM report_time) THEN 1
            WHEN passport_num IN (SELECT passport_num FROM fact_blacklist) THEN 1
            WHEN account_valid_to < (FROM report_time) THEN 2 END AS event_type
FROM fact_transactions JOIN card_owners USING (card_num)
