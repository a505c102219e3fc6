-- uses: channel_cards, digest_summary, anomaly_events
WITH clients AS (
    SELECT client_id, category, (SELECT run_id FROM digest_runs WHERE completed_at IS NOT NULL
        ORDER BY started_at DESC, run_id DESC LIMIT 1) AS run_id
    FROM workspaces
)
SELECT client_id, category, total_spend, spend_change, blended_cpa,
    coalesce(cards, 0) AS card_count, coalesce(stale, 0) AS stale_cards,
    coalesce(flagged, 0) AS anomaly_count,
    rank() OVER (ORDER BY anomaly_count DESC, stale_cards DESC) AS attention_rank
FROM clients
LEFT JOIN digest_summary USING (run_id, client_id)
LEFT JOIN (
    SELECT run_id, client_id, count(*) AS cards, count(*) FILTER (is_stale) AS stale
    FROM channel_cards GROUP BY ALL
) USING (run_id, client_id)
LEFT JOIN (SELECT run_id, client_id, count(*) AS flagged FROM anomaly_events GROUP BY ALL)
    USING (run_id, client_id)
