-- Terminals that significantly many cards, at the level 0.001, used before their first confirmed fraud.
WITH frauds AS (
    SELECT transaction_id FROM review_labels WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_ts DESC, is_fraud DESC) = 1
        AND is_fraud = 1
),
cards AS (
    SELECT card_num, min(trans_date) FILTER (trans_id IN (FROM frauds)) AS first_fraud
    FROM fact_transactions GROUP BY card_num
),
terminals AS (
    SELECT terminal, count(DISTINCT card_num) AS cards,
           count(DISTINCT card_num) FILTER (first_fraud IS NOT NULL) AS defrauded_cards
    FROM fact_transactions JOIN cards USING (card_num)
    WHERE terminal IS NOT NULL AND coalesce(trans_date < first_fraud, true)
    GROUP BY terminal
),
above_average AS MATERIALIZED (
    SELECT *, cards * (sum(defrauded_cards) OVER () / sum(cards) OVER ()) AS expected_cards FROM terminals
    QUALIFY defrauded_cards >= 3 AND defrauded_cards > expected_cards
)
SELECT *, sqrt(2 * greatest(
    defrauded_cards * ln(defrauded_cards / expected_cards)
    + (cards - defrauded_cards) * ln(greatest(cards - defrauded_cards, 1) / (cards - expected_cards)), 0
)) AS z_score
FROM above_average WHERE z_score >= 3.090232306167813
