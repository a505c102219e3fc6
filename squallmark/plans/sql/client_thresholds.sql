-- The strictest override of each client and metric.
SELECT client_id, metric, min(threshold) AS of_client FROM anomaly_thresholds GROUP BY ALL
