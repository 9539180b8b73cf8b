-- The client history under both policies, with the run that wrote each version.
SELECT c.* EXCLUDE (run_ts, change_ts, create_dt, update_dt), effective_from, effective_to, deleted_flg, v.run_ts
FROM replayed_versions v
JOIN client_changes c ON history = 'clients ' || policy AND key = client_id AND values_from = change_ts
