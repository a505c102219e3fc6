-- Each distinct snapshot against the prior that was known when it was fetched.
-- uses: client_thresholds, metric_thresholds
WITH distinct_snapshots AS (SELECT DISTINCT * FROM metric_snapshots),
paired AS (
    SELECT own.*,
        earlier.value AS prior_value
    FROM distinct_snapshots AS own
    LEFT JOIN distinct_snapshots AS earlier
        ON own.client_id = earlier.client_id AND own.channel = earlier.channel
        AND own.metric = earlier.metric AND own.period_end = earlier.period_end + 7
        AND earlier.fetched_at <= own.fetched_at
    QUALIFY row_number() OVER (
        PARTITION BY own.run_id, own.client_id, own.channel, own.metric
        ORDER BY earlier.fetched_at DESC, earlier.run_id DESC) = 1
)
SELECT paired.*, (value - prior_value)::DECIMAL(24, 6) AS abs_change,
    abs_change / nullif(abs(prior_value), 0) AS rel_change,
    coalesce(of_client, of_metric, 0.30) AS threshold,
    rel_change IS NOT NULL AND abs(abs_change) >= threshold * abs(prior_value) AS is_anomaly
FROM paired
LEFT JOIN client_thresholds USING (client_id, metric)
LEFT JOIN metric_thresholds USING (metric)
