-- uses: scored_readings
SELECT location, count(*) AS total_days,
    count(*) FILTER (max_temp_c >= 35) AS heat_stress_days,
    count(*) FILTER (max_temp_c >= 40) AS extreme_heat_days,
    (2000 * heat_stress_days + total_days) // (2 * total_days) / 10 AS heat_stress_pct,
    round(max(max_temp_c)::DECIMAL(28, 9), 1)::DOUBLE AS peak_temp_c,
    round(avg(max_temp_c::DECIMAL(28, 9))::DECIMAL(28, 11), 1)::DOUBLE AS avg_max_temp_c,
    CASE WHEN 2 * heat_stress_days >= total_days THEN 'HIGH — consider digital-first mix'
        WHEN 4 * heat_stress_days >= total_days THEN 'MODERATE — monitor outdoor performance'
        ELSE 'LOW — outdoor conditions acceptable' END AS campaign_mix_signal
FROM scored_readings
WHERE fetch_date >= DATE '2025-05-26'
GROUP BY location
