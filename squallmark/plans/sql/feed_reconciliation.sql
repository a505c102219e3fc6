-- uses: wow_deltas, sliding_metrics
WITH recounted AS (SELECT * FROM sliding_metrics SEMI JOIN digest_runs USING (period_end)),
paired AS (
    SELECT client_id, channel, metric, period_end, run_id IS NOT NULL AS is_stored,
        period_start IS NOT NULL AS is_recounted, abs(recounted.value - wow_deltas.value) AS gap,
        abs(wow_deltas.value) AS size,
        is_stored AND is_recounted AND recounted.value IS DISTINCT FROM wow_deltas.value
            AND (100 * gap <= size) IS NOT TRUE AS differs
    FROM wow_deltas FULL JOIN recounted USING (client_id, channel, metric, period_end)
)
SELECT client_id, channel, metric,
    count(*) FILTER (is_stored AND is_recounted) AS compared_periods,
    count(*) FILTER (differs) AS discrepancies, count(*) FILTER (NOT is_recounted) AS only_stored,
    count(*) FILTER (NOT is_stored) AS only_recounted, max(gap / nullif(size, 0)) AS largest_gap,
    max(period_end) FILTER (differs) AS last_discrepancy
FROM paired
GROUP BY ALL
