-- The card history, with the run that wrote each version.
SELECT card_num, account_num, effective_from, effective_to, deleted_flg, v.run_ts
FROM replayed_versions v JOIN stage_cards ON history = 'cards' AND key = card_num AND values_from = change_ts
