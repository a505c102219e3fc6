-- uses: judged_snapshots
SELECT run_id, client_id, channel, metric, period_end, fetched_at, value, prior_value, abs_change,
    rel_change, threshold
FROM judged_snapshots
WHERE is_anomaly
