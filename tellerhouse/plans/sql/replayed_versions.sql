-- The versions of clients, accounts and cards, found by replaying each key's events one at a time.
-- `values_from` is the change time of the staged row whose values a version carries.
WITH RECURSIVE
changes AS (
    SELECT 'clients ' || policy AS history, client_id AS key, run_ts, change_ts, update_dt,
           json_array(last_name, first_name, patronymic, passport_num, passport_valid_to, phone)::VARCHAR AS tracked
    FROM client_changes
    UNION ALL
    SELECT 'accounts ' || policy, account_num, run_ts, change_ts, update_dt, json_array(valid_to, client)::VARCHAR
    FROM account_changes
    UNION ALL
    SELECT 'cards', card_num, run_ts, change_ts, update_dt, json_array(account_num)::VARCHAR FROM stage_cards
),
present AS (
    SELECT 'clients ' || policy AS history, client_id AS key, run_ts FROM clean_clients
    UNION SELECT 'accounts ' || policy, account_num, run_ts FROM clean_accounts
    UNION SELECT 'cards', card_num, run_ts FROM clean_cards
),
runs AS (
    SELECT unnest(['clients expired', 'clients valid']) AS history, run_ts FROM bank_clients
    UNION SELECT unnest(['accounts expired', 'accounts valid']), run_ts FROM bank_accounts
    UNION SELECT 'cards', run_ts FROM bank_cards
),
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY history, key ORDER BY run_ts, change_ts) AS step
    FROM (
        SELECT * FROM changes
        UNION ALL BY NAME
        (SELECT history, key, runs.run_ts FROM changes JOIN runs USING (history) EXCEPT SELECT * FROM present)
    )
),
replay AS (
    SELECT DISTINCT history, key, 0::BIGINT AS step,
           NULL::STRUCT(
               starts TIMESTAMP, flag VARCHAR, tracked VARCHAR, values_from TIMESTAMP, run_ts TIMESTAMP
           ) AS latest
    FROM changes
    UNION ALL
    SELECT e.history, e.key, e.step,
           CASE WHEN e.change_ts IS NULL AND latest.flag = 'N' AND latest.starts < e.run_ts
                THEN (e.run_ts, 'Y', latest.tracked, latest.values_from, e.run_ts)
                WHEN e.change_ts IS NOT NULL AND latest IS NULL
                THEN (e.update_dt, 'N', e.tracked, e.change_ts, e.run_ts)
                WHEN e.change_ts > latest.starts AND (latest.flag = 'Y' OR e.tracked <> latest.tracked)
                THEN (e.change_ts, 'N', e.tracked, e.change_ts, e.run_ts)
                ELSE latest END
    FROM replay r JOIN steps e ON e.history = r.history AND e.key = r.key AND e.step = r.step + 1
)
SELECT history, key, values_from, starts AS effective_from,
       coalesce(lead(starts) OVER in_order - INTERVAL 1 SECOND, TIMESTAMP '9999-12-31') AS effective_to,
       flag AS deleted_flg, run_ts
FROM (SELECT DISTINCT history, key, latest.* FROM replay WHERE latest IS NOT NULL)
WINDOW in_order AS (PARTITION BY history, key ORDER BY starts)
