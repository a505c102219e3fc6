-- uses: scored_readings, latest_observations
WITH pairs AS (
    SELECT location, forecast.risk_category AS said, final.risk_category AS was,
        (fetch_date - (forecast.ingested_at AT TIME ZONE 'Asia/Kolkata')::DATE)::INT AS lead_days,
        forecast.campaign_risk_index::DECIMAL(18, 3) - final.campaign_risk_index::DECIMAL(18, 3)
            AS miss
    FROM (SELECT DISTINCT * FROM scored_readings) AS forecast
    JOIN latest_observations AS final USING (location, fetch_date)
    WHERE fetch_date < (final.ingested_at AT TIME ZONE 'Asia/Kolkata')::DATE
)
SELECT location, lead_days, count(*) AS pairs, avg(miss) AS mean_error,
    avg(abs(miss)) AS mean_abs_error, count(*) FILTER (said = was) AS same_band,
    count(*) FILTER (said <> 'HIGH' AND was = 'HIGH') AS missed_high,
    count(*) FILTER (said = 'HIGH' AND was <> 'HIGH') AS false_high
FROM pairs
WHERE lead_days >= 0 AND miss IS NOT NULL
GROUP BY ALL
