-- Every landed blacklist row with its date parsed into `listed_on`, null if that is invalid.
SELECT *,
       CASE WHEN regexp_full_match(entry_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND entry_dt >= '0001'
            THEN try_strptime(entry_dt, '%Y-%m-%d') END AS listed_on
FROM blacklist_feed
