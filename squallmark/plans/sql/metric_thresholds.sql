-- The strictest override of each metric that applies to every client.
SELECT metric, min(threshold) AS of_metric
FROM anomaly_thresholds
WHERE client_id IS NULL
GROUP BY ALL
