WITH points AS (
    SELECT *
    FROM metric_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY client_id, channel, metric, period_end
        ORDER BY fetched_at DESC, run_id DESC) = 1
)
SELECT client_id, channel, metric, period_end, run_id, value, is_stale, prior_value,
    (value - prior_value)::DECIMAL(24, 6) AS abs_change,
    abs_change / nullif(abs(prior_value), 0) AS rel_change
FROM points
LEFT JOIN (
    SELECT client_id, channel, metric, period_end + 7 AS period_end, value AS prior_value
    FROM points
) USING (client_id, channel, metric, period_end)
