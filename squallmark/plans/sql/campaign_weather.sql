-- Every campaign day with its client's category and its weather, where they are known.
-- uses: paid_campaign_days, latest_observations
SELECT days.*, category, campaign_risk_index, risk_category, max_temp_c, temp_variance_c,
    precipitation_prob, precipitation_mm, windspeed_kmh, fetch_date IS NOT NULL AS has_weather
FROM paid_campaign_days AS days
LEFT JOIN workspaces USING (client_id)
LEFT JOIN latest_observations AS weather
    ON weather.location = days.location AND fetch_date = report_date
