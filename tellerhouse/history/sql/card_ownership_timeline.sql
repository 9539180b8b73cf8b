-- The periods in which each card belonged to one account and client.
WITH pieces AS (
    SELECT card_num, account_num, client_id,
           greatest(k.effective_from, a.effective_from, c.effective_from) AS starts,
           least(k.effective_to, a.effective_to, c.effective_to) AS ends
    FROM card_history k JOIN account_history a USING (account_num) JOIN client_history c ON client_id = client
    WHERE 'Y' NOT IN (k.deleted_flg, a.deleted_flg, c.deleted_flg) AND starts <= ends
),
breaks AS (
    SELECT *, starts IS DISTINCT FROM
              lag(ends) OVER (PARTITION BY card_num, account_num, client_id ORDER BY starts)
              + INTERVAL 1 SECOND AS opens
    FROM pieces
)
SELECT card_num, account_num, client_id, min(starts) AS owned_from, strftime(max(ends), '%Y-%m-%d %H:%M:%S') AS owned_to
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY starts) AS stretch FROM breaks)
GROUP BY card_num, account_num, client_id, stretch
