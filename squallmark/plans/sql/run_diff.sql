WITH pairs AS (
    SELECT period_end,
        lag(run_id) OVER (PARTITION BY period_end ORDER BY started_at, run_id) AS old_run_id,
        run_id AS new_run_id
    FROM digest_runs
    QUALIFY old_run_id IS NOT NULL
),
older AS (
    SELECT DISTINCT pairs.*, client_id, channel, metric, value AS old_value, true AS in_old
    FROM pairs JOIN metric_snapshots ON run_id = old_run_id
),
newer AS (
    SELECT DISTINCT pairs.*, client_id, channel, metric, value AS new_value, true AS in_new
    FROM pairs JOIN metric_snapshots ON run_id = new_run_id
)
SELECT period_end, old_run_id, new_run_id, client_id, channel, metric,
    CASE WHEN in_old AND in_new THEN 'restated' WHEN in_new THEN 'added' ELSE 'removed' END
        AS change_type,
    old_value, new_value, (new_value - old_value)::DECIMAL(24, 6) AS difference
FROM older FULL JOIN newer USING (period_end, old_run_id, new_run_id, client_id, channel, metric)
WHERE change_type <> 'restated' OR old_value IS DISTINCT FROM new_value
