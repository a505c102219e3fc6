-- uses: scored_readings
SELECT location, fetch_date - dayofweek(fetch_date)::INT AS week_start,
    round(avg(campaign_risk_index::DECIMAL(28, 9))::DECIMAL(28, 11), 3)::DOUBLE AS avg_risk_score,
    round(avg(avg_temp_c::DECIMAL(28, 9))::DECIMAL(28, 11), 1)::DOUBLE AS avg_temp_c,
    round(avg(precipitation_prob::DECIMAL(28, 9))::DECIMAL(28, 11), 1)::DOUBLE
        AS avg_precip_prob_pct,
    round(sum(precipitation_mm::DECIMAL(28, 9)), 1)::DOUBLE AS total_rainfall_mm,
    count(*) FILTER (campaign_risk_index >= 0.70) AS high_risk_days,
    count(*) FILTER (campaign_risk_index BETWEEN 0.40 AND 0.69) AS medium_risk_days,
    count(*) FILTER (campaign_risk_index < 0.30) AS low_risk_days
FROM scored_readings
WHERE fetch_date >= DATE '2025-05-26'
GROUP BY ALL
