-- uses: channel_freshness, judged_snapshots
WITH written AS (
    SELECT run_id, count(*) AS stored, count(*) FILTER (is_anomaly) AS flagged
    FROM judged_snapshots GROUP BY ALL
),
fetches AS (
    SELECT *, bool_or(state = 'failed') OVER (PARTITION BY run_id, channel) AS channel_failed
    FROM channel_freshness
)
SELECT run_id, started_at, completed_at,
    coalesce(list_sort(list(DISTINCT channel) FILTER (NOT channel_failed)), []) AS channels_ok,
    coalesce(list_sort(list(DISTINCT channel) FILTER (channel_failed)), []) AS channels_failed,
    count(*) FILTER (state <> 'failed') AS fetches_ok,
    count(*) FILTER (state = 'failed') AS fetches_failed,
    coalesce(max(stored), 0) AS rows_written, coalesce(max(flagged), 0) AS anomalies_flagged,
    CASE WHEN completed_at IS NULL THEN 'incomplete' WHEN fetches_ok = 0 THEN 'failed'
        WHEN bool_and(state IN ('fresh', 'late')) THEN 'success' ELSE 'partial' END AS status,
    coalesce(list_sort(list(DISTINCT error) FILTER (error IS NOT NULL)), []) AS errors
FROM digest_runs LEFT JOIN fetches USING (run_id) LEFT JOIN written USING (run_id)
GROUP BY run_id, started_at, completed_at
