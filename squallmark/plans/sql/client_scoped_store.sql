SELECT client_id, client_name, count(run_id) AS snapshot_rows, count(DISTINCT run_id) AS run_count,
    count(DISTINCT (channel, metric)) FILTER (run_id IS NOT NULL) AS series_count,
    count(*) FILTER (is_stale) AS stale_rows, min(period_end) AS first_period_end,
    max(period_end) AS last_period_end
FROM workspaces LEFT JOIN (SELECT DISTINCT * FROM metric_snapshots) USING (client_id)
GROUP BY ALL
