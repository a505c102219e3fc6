-- uses: scored_landed_days, row_violations
SELECT fetch_date, location, 'India' AS country, latitude, longitude, avg_temp_c, max_temp_c,
    min_temp_c, temp_variance_c, precipitation_mm, precipitation_prob, windspeed_kmh, weathercode,
    campaign_risk_index, risk_category, pipeline_run_id, ingested_at
FROM scored_landed_days
ANTI JOIN row_violations USING (pipeline_run_id, location)
LEFT JOIN locations USING (location)
