-- uses: wow_deltas
SELECT client_id, channel, metric, period_end, category, value, count(*) OVER peers AS peer_count,
    median(value::DOUBLE) OVER peers AS peer_median,
    (rank() OVER (peers ORDER BY value) - 1) / nullif(peer_count - 1, 0) AS share_below
FROM wow_deltas JOIN workspaces USING (client_id)
WHERE metric IN ('cpa', 'ctr', 'bounce_rate', 'mql_rate') AND value IS NOT NULL AND NOT is_stale
    AND category IS NOT NULL
WINDOW peers AS (PARTITION BY category, channel, metric, period_end)
