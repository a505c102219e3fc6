-- uses: anomaly_events
SELECT run_id, client_id, count(*) OVER digest AS anomaly_count,
    count(*) FILTER (abs_change > 0) OVER digest AS rises,
    count(*) FILTER (abs_change < 0) OVER digest AS falls,
    channel AS top_channel, metric AS top_metric, rel_change AS top_change
FROM anomaly_events
WINDOW digest AS (PARTITION BY run_id, client_id)
QUALIFY row_number() OVER (digest ORDER BY round(abs(rel_change), 9) DESC, channel, metric) = 1
