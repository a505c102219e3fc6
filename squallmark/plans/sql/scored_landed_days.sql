-- The flattened days of the landing log, scored.
-- uses: flatten_daily
WITH temperatures AS (
    SELECT *,
        printf('%.2f', max_temp_c - min_temp_c)::DOUBLE AS temp_variance_c,
        printf('%.2f', (max_temp_c + min_temp_c) / 2)::DOUBLE AS avg_temp_c
    FROM flatten_daily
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
SELECT *,
    CASE WHEN campaign_risk_index >= 0.70 THEN 'HIGH'
        WHEN campaign_risk_index >= 0.40 THEN 'MEDIUM'
        WHEN campaign_risk_index IS NOT NULL THEN 'LOW' END AS risk_category
FROM indexed
