-- uses: sliding_metrics, channel_freshness, wow_deltas, client_thresholds, metric_thresholds
SELECT run_id, client_id, channel, metric, value, period_start, period_end, fetched_at, is_stale,
    prior_value, (value - prior_value)::DECIMAL(24, 6) AS abs_change,
    abs_change / nullif(abs(prior_value), 0) AS rel_change,
    coalesce(of_client, of_metric, 0.30) AS threshold,
    rel_change IS NOT NULL AND abs(abs_change) >= threshold * abs(prior_value) AS is_anomaly
FROM (SELECT run_id, period_end FROM digest_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
JOIN channel_freshness USING (run_id)
JOIN sliding_metrics USING (client_id, channel, period_end)
LEFT JOIN (
    SELECT client_id, channel, metric, period_end + 7 AS period_end, value AS prior_value
    FROM wow_deltas
) USING (client_id, channel, metric, period_end)
LEFT JOIN client_thresholds USING (client_id, metric)
LEFT JOIN metric_thresholds USING (metric)
WHERE state <> 'failed'
