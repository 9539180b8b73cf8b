-- A sound copy of the inherited account history.
WITH winners AS (
    SELECT account_num, valid_to, client, date_trunc('second', effective_from) AS starts, deleted_flg
    FROM legacy_account_hist WHERE account_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_num, starts ORDER BY deleted_flg DESC, valid_to DESC, client DESC
    ) = 1
),
changes AS (
    SELECT * FROM winners
    QUALIFY (valid_to, client, deleted_flg) IS DISTINCT FROM
            lag((valid_to, client, deleted_flg)) OVER (PARTITION BY account_num ORDER BY starts)
)
SELECT account_num, valid_to, client, starts AS effective_from,
       strftime(coalesce(lead(starts) OVER (PARTITION BY account_num ORDER BY starts) - INTERVAL 1 SECOND,
                         TIMESTAMP '9999-12-31'), '%Y-%m-%d %H:%M:%S') AS effective_to,
       deleted_flg
FROM changes
