-- uses: wow_deltas
SELECT shown.*, wow_deltas.value AS value_now, value_then IS DISTINCT FROM value_now AS restated
FROM (
    SELECT client_id, channel, metric, period_end, run_id,
        fetched_at, is_stale, value AS value_then
    FROM metric_snapshots
    WHERE fetched_at <= TIMESTAMPTZ '2025-06-17 03:30:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY client_id, channel, metric
        ORDER BY period_end DESC, fetched_at DESC, run_id DESC) = 1
) AS shown
JOIN wow_deltas USING (client_id, channel, metric, period_end)
