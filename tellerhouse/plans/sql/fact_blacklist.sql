-- One row per passport: the first run that listed it, with that run's earliest date.
SELECT * FROM (
    SELECT left(passport_num, 30) AS passport_num, listed_on AS entry_dt, run_ts
    FROM checked_listings WHERE passport_num <> '' AND listed_on IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY passport_num ORDER BY run_ts, entry_dt) = 1
