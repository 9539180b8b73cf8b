-- The source, terminal and blacklist rows that can never be loaded.
SELECT source, run_ts, raw_key, CASE WHEN coalesce(key, '') = '' THEN 'no_key' ELSE other_reason END AS reason
FROM (
    SELECT 'bank_clients' AS source, run_ts, client_id AS raw_key, client_id AS key,
           CASE WHEN create_dt IS NULL AND update_dt IS NULL THEN 'no_change_time' END AS other_reason
    FROM bank_clients
    UNION ALL
    SELECT 'bank_accounts', run_ts, account, account,
           CASE WHEN create_dt IS NULL AND update_dt IS NULL THEN 'no_change_time' END
    FROM bank_accounts
    UNION ALL
    SELECT 'bank_cards', run_ts, card_num, replace(card_num, ' ', ''),
           CASE WHEN create_dt IS NULL AND update_dt IS NULL THEN 'no_change_time' END
    FROM bank_cards
    UNION ALL
    SELECT 'terminal_feed', run_ts, terminal_id, terminal_id, NULL FROM terminal_feed
    UNION ALL
    SELECT 'blacklist_feed', run_ts, passport_num, passport_num, CASE WHEN listed_on IS NULL THEN 'bad_date' END
    FROM checked_listings
)
WHERE reason IS NOT NULL
