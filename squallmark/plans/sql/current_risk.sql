-- uses: scored_readings, latest_observations
SELECT location, fetch_date, pipeline_run_id, ingested_at, campaign_risk_index, risk_category,
    first_high_at
FROM latest_observations
LEFT JOIN (
    SELECT location, fetch_date, min(ingested_at) AS first_high_at
    FROM scored_readings WHERE risk_category = 'HIGH' GROUP BY ALL
) USING (location, fetch_date)
