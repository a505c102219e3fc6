-- uses: scored_readings
SELECT location,
    round(avg(campaign_risk_index::DECIMAL(28, 9))::DECIMAL(28, 11), 3)::DOUBLE
        AS avg_risk_this_week,
    round(avg(avg_temp_c::DECIMAL(28, 9))::DECIMAL(28, 11), 1)::DOUBLE AS avg_temp_c,
    round(avg(precipitation_prob::DECIMAL(28, 9))::DECIMAL(28, 11), 1)::DOUBLE
        AS avg_rain_probability_pct,
    round(sum(precipitation_mm::DECIMAL(28, 9)), 1)::DOUBLE AS total_rainfall_mm,
    round(avg(windspeed_kmh::DECIMAL(28, 9))::DECIMAL(28, 11), 1)::DOUBLE AS avg_windspeed_kmh,
    arg_max(risk_category, campaign_risk_index) AS dominant_risk_category,
    rank() OVER (ORDER BY sum(round(campaign_risk_index * 1000)) / count(campaign_risk_index)
        DESC NULLS LAST) AS risk_rank
FROM scored_readings
WHERE fetch_date >= DATE '2025-06-22'
GROUP BY location
