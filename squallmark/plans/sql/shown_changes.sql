-- The values that each run shows, with the movement that their own run saw.
-- uses: last_good_snapshot, judged_snapshots
SELECT shown.*, prior_value, rel_change, is_anomaly
FROM last_good_snapshot AS shown
JOIN (SELECT *, run_id AS source_run_id FROM judged_snapshots)
    USING (source_run_id, client_id, channel, metric)
