-- uses: sliding_metrics
SELECT 'catch-up-' || period_end AS run_id, *, TIMESTAMPTZ '2025-06-25 12:00:00+00' AS fetched_at,
    true AS is_stale
FROM sliding_metrics ANTI JOIN metric_snapshots USING (client_id, channel, metric, period_end)
WHERE period_end >= (SELECT min(period_end) FROM digest_runs)
    AND period_end <= (SELECT max(period_end) FROM digest_runs)
    AND period_end NOT IN (SELECT period_end FROM digest_runs WHERE completed_at IS NOT NULL)
