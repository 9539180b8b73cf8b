-- Each card number keyed by digit groups and by removing spaces.
SELECT card_num AS raw_card_num,
       CASE WHEN n > 0 THEN left(substr(card_num, 1, n) || substr(card_num, 6, n)
                                 || substr(card_num, 11, n) || substr(card_num, 16, n), 20) END AS grouped_key,
       nullif(left(replace(card_num, ' ', ''), 20), '') AS stripped_key,
       coalesce(grouped_key = stripped_key, false) AS agree
FROM (SELECT DISTINCT card_num, strpos(card_num, ' ') - 1 AS n FROM bank_cards WHERE card_num IS NOT NULL)
