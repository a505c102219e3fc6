-- uses: latest_observations
SELECT location, fetch_date - dayofweek(fetch_date)::INT AS week_start, count(*) AS day_count,
    count(*) FILTER (risk_category = 'HIGH') AS high_days,
    count(*) FILTER (risk_category = 'MEDIUM') AS medium_days,
    count(*) FILTER (risk_category = 'LOW') AS low_days,
    count(*) FILTER (risk_category IS NULL) AS unscored_days,
    round(avg(campaign_risk_index::DECIMAL(28, 9))::DECIMAL(28, 11), 3)::DOUBLE AS avg_risk_score,
    round(sum(precipitation_mm::DECIMAL(28, 9)), 1)::DOUBLE AS total_rainfall_mm
FROM latest_observations
GROUP BY ALL
