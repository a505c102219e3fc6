WITH calendar AS (
    SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS position FROM digest_runs
),
fetched AS (
    SELECT DISTINCT run_id, client_id, channel, position
    FROM channel_fetches JOIN calendar USING (run_id)
),
good AS (SELECT DISTINCT * FROM metric_snapshots JOIN calendar USING (run_id) WHERE NOT is_stale)
SELECT fetched.run_id, client_id, channel,
    metric, good.run_id AS source_run_id, value, period_end, fetched_at,
    good.run_id <> fetched.run_id AS is_stale
FROM fetched JOIN good USING (client_id, channel)
WHERE good.position <= fetched.position
QUALIFY row_number() OVER (
    PARTITION BY fetched.run_id, client_id, channel, metric
    ORDER BY good.position DESC) = 1
