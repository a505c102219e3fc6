-- uses: wow_deltas, client_thresholds, metric_thresholds
SELECT client_id, channel, metric, period_end, value, prior_value, rel_change,
    coalesce(of_client, of_metric, 0.30) AS threshold,
    CASE WHEN of_client IS NOT NULL THEN 'client' WHEN of_metric IS NOT NULL THEN 'metric'
        ELSE 'default' END AS threshold_source,
    rel_change IS NOT NULL AND abs(abs_change) >= threshold * abs(prior_value) AS is_anomaly
FROM wow_deltas
LEFT JOIN client_thresholds USING (client_id, metric)
LEFT JOIN metric_thresholds USING (metric)
