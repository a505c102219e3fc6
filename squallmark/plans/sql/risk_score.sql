-- uses: scored_readings
SELECT pipeline_run_id, location, fetch_date, max_temp_c, min_temp_c, precipitation_prob,
    windspeed_kmh, temp_variance_c, avg_temp_c, campaign_risk_index, risk_category
FROM scored_readings
