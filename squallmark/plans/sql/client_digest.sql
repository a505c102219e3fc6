-- uses: channel_cards, digest_summary, anomaly_events
SELECT run_id, client_id, period_end, summary, cards, coalesce(anomalies, []) AS anomalies
FROM (
    SELECT run_id, client_id,
        list(struct_pack(channel, is_stale, metrics) ORDER BY channel) AS cards
    FROM channel_cards GROUP BY ALL
)
JOIN digest_runs USING (run_id)
LEFT JOIN (
    SELECT run_id, client_id, struct_pack(total_spend, total_conversions, blended_cpa, spend_change,
        conversions_change, cpa_change, is_stale) AS summary
    FROM digest_summary
) USING (run_id, client_id)
LEFT JOIN (
    SELECT run_id, client_id,
        list(struct_pack(channel, metric, rel_change) ORDER BY channel, metric) AS anomalies
    FROM anomaly_events GROUP BY ALL
) USING (run_id, client_id)
WHERE completed_at IS NOT NULL
