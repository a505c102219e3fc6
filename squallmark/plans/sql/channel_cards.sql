-- uses: shown_changes
WITH headlines (channel, names) AS (
    VALUES ('paid_search', ['spend', 'cpa', 'conversions']),
        ('paid_social', ['spend', 'cpa', 'conversions']),
        ('web', ['sessions', 'bounce_rate', 'goal_completions']),
        ('crm', ['new_leads', 'mql_rate', 'pipeline_value'])
),
filled AS (
    SELECT run_id, client_id, channel, count(*) < 3 OR bool_or(is_stale) AS is_stale,
        list(struct_pack(metric, value, rel_change, is_anomaly, fetched_at)
            ORDER BY list_position(names, metric)) AS metrics
    FROM shown_changes JOIN headlines USING (channel)
    WHERE list_contains(names, metric)
    GROUP BY ALL
)
SELECT run_id, client_id, channel, coalesce(is_stale, true) AS is_stale,
    coalesce(metrics, []) AS metrics
FROM (SELECT DISTINCT run_id, client_id, channel FROM channel_fetches)
SEMI JOIN digest_runs USING (run_id)
SEMI JOIN headlines USING (channel)
LEFT JOIN filled USING (run_id, client_id, channel)
