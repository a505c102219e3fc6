-- uses: current_weather_upsert
SELECT location, count(*) AS day_count, count(*) FILTER (merge_action <> 'kept') AS fresh_days,
    round(avg(campaign_risk_index::DECIMAL(28, 9))::DECIMAL(28, 11), 3)::DOUBLE
        AS avg_risk_this_week,
    round(sum(precipitation_mm::DECIMAL(28, 9)), 1)::DOUBLE AS total_rainfall_mm,
    arg_max(risk_category, campaign_risk_index) AS dominant_risk_category,
    rank() OVER (ORDER BY sum(round(campaign_risk_index * 1000)) / count(campaign_risk_index)
        DESC NULLS LAST) AS risk_rank
FROM current_weather_upsert
WHERE fetch_date >= DATE '2025-06-22'
GROUP BY location
