-- uses: channel_freshness, judged_snapshots
WITH recent AS (
    SELECT run_id, (row_number() OVER (ORDER BY started_at DESC, run_id DESC))::INT AS recency,
        completed_at IS NOT NULL AS is_complete
    FROM digest_runs
    QUALIFY recency <= 3
),
slots AS (
    SELECT client_id, channels, unnest((SELECT list(recent) FROM recent), recursive := true)
    FROM workspaces
),
fetched AS (
    SELECT run_id, client_id, list(channel) AS tried,
        list(channel ORDER BY channel) FILTER (state <> 'failed') AS worked,
        list(channel ORDER BY channel) FILTER (state = 'failed') AS failed
    FROM channel_freshness GROUP BY ALL
),
written AS (
    SELECT run_id, client_id, count(*) AS stored, count(*) FILTER (is_anomaly) AS flagged
    FROM judged_snapshots GROUP BY ALL
)
SELECT client_id, run_id, recency, is_complete, coalesce(worked, []) AS channels_ok,
    coalesce(failed, []) AS channels_failed,
    list_sort(list_distinct([name FOR name IN coalesce(channels, [])
        IF NOT list_contains(coalesce(tried, []), name)])) AS channels_missing,
    coalesce(stored, 0) AS rows_written, coalesce(flagged, 0) AS anomalies_flagged
FROM slots LEFT JOIN fetched USING (run_id, client_id) LEFT JOIN written USING (run_id, client_id)
