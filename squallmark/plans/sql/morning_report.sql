-- uses: digest_summary, recent_runs_panel, missed_digests, spend_at_risk
WITH missed AS (
    SELECT client_id, count(*) AS missed_days FROM missed_digests GROUP BY client_id
),
exposure AS (
    SELECT client_id, sum(high_days)::BIGINT AS high_days, sum(exposed_spend) AS exposed_spend
    FROM spend_at_risk
    GROUP BY client_id
)
SELECT client_id, run_id, total_spend, blended_cpa, spend_change, is_stale, channels_failed,
    rows_written, anomalies_flagged, coalesce(missed_days, 0) AS missed_days,
    coalesce(high_days, 0) AS high_days, coalesce(exposed_spend, 0) AS exposed_spend
FROM recent_runs_panel
LEFT JOIN digest_summary USING (run_id, client_id)
LEFT JOIN missed USING (client_id)
LEFT JOIN exposure USING (client_id)
WHERE recency = 1
