-- uses: relative_rates
SELECT category, factor, count(*) AS pairs,
    if(count(DISTINCT level) > 1 AND count(DISTINCT relative_rate) > 1,
        corr(level, relative_rate), NULL) AS correlation
FROM relative_rates
UNPIVOT (level FOR factor IN (campaign_risk_index, max_temp_c, temp_variance_c, precipitation_prob,
    precipitation_mm, windspeed_kmh))
GROUP BY ALL
