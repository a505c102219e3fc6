-- Every stored reading as a fact row.
WITH cleaned AS (
    SELECT * REPLACE (
        if(isfinite(max_temp_c), max_temp_c, NULL) AS max_temp_c,
        if(isfinite(min_temp_c), min_temp_c, NULL) AS min_temp_c,
        if(isfinite(precipitation_mm), precipitation_mm, NULL) AS precipitation_mm,
        if(isfinite(precipitation_prob), precipitation_prob, NULL) AS precipitation_prob,
        if(isfinite(windspeed_kmh), windspeed_kmh, NULL) AS windspeed_kmh,
        if(isfinite(weathercode), weathercode, NULL) AS weathercode)
    FROM weather_readings
),
temperatures AS (
    SELECT *,
        printf('%.2f', max_temp_c - min_temp_c)::DOUBLE AS temp_variance_c,
        printf('%.2f', (max_temp_c + min_temp_c) / 2)::DOUBLE AS avg_temp_c
    FROM cleaned
),
indexed AS (
    SELECT *,
        CASE WHEN temp_variance_c + precipitation_prob + windspeed_kmh IS NOT NULL THEN
            printf('%.3f', least(temp_variance_c / 15, 1) * 0.30::DOUBLE
                + precipitation_prob / 100 * 0.50::DOUBLE
                + least(windspeed_kmh / 60, 1) * 0.20::DOUBLE)::DOUBLE
        END AS campaign_risk_index
    FROM temperatures
)
SELECT fetch_date, location, country, latitude, longitude, avg_temp_c, max_temp_c, min_temp_c,
    temp_variance_c, precipitation_mm, precipitation_prob, windspeed_kmh, weathercode,
    campaign_risk_index,
    CASE WHEN campaign_risk_index >= 0.70 THEN 'HIGH'
        WHEN campaign_risk_index >= 0.40 THEN 'MEDIUM'
        WHEN campaign_risk_index IS NOT NULL THEN 'LOW' END AS risk_category,
    pipeline_run_id, ingested_at
FROM indexed
