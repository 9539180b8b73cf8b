-- Transaction ids that were delivered with differing contents.
SELECT trans_id, count(*) AS deliveries,
       count(DISTINCT (v.trans_date, v.amt, v.card_num, v.oper_type, v.oper_result, v.terminal)) AS variants,
       min(v.amt) AS min_amt, max(v.amt) AS max_amt, f.amt AS loaded_amt, max(v.run_ts) AS last_run_ts
FROM valid_transactions v JOIN fact_transactions f USING (trans_id)
GROUP BY trans_id, f.amt HAVING variants > 1
