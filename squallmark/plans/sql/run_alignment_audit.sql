-- uses: channel_freshness
SELECT run_id, client_id, channel,
    CASE WHEN state IS NULL THEN 'not_logged'
        WHEN state <> 'failed' AND stored IS NULL THEN 'not_stored'
        WHEN state = 'failed' AND stored > 0 THEN 'stored_after_failure' END AS problem,
    state, coalesce(stored, 0) AS snapshot_rows,
    CASE WHEN completed_at IS NOT NULL THEN 'complete' WHEN started_at IS NOT NULL THEN 'incomplete'
        ELSE 'unlisted' END AS run_state
FROM channel_freshness
FULL JOIN (
    SELECT run_id, client_id, channel, count(DISTINCT metric) AS stored
    FROM metric_snapshots GROUP BY ALL
) USING (run_id, client_id, channel)
LEFT JOIN digest_runs USING (run_id)
WHERE problem IS NOT NULL
