-- uses: scored_readings
WITH numbered AS (
    SELECT *, campaign_risk_index::DECIMAL(18, 3) AS exact_index,
        row_number() OVER (ORDER BY location, fetch_date, ingested_at, pipeline_run_id) AS position
    FROM scored_readings
    WHERE fetch_date >= DATE '2025-06-11'
)
SELECT location, fetch_date, campaign_risk_index, risk_category, avg_temp_c, precipitation_prob,
    precipitation_mm, windspeed_kmh,
    round((avg(exact_index) OVER (along ROWS 2 PRECEDING))::DECIMAL(28, 11), 3)::DOUBLE
        AS risk_3day_rolling_avg,
    (exact_index - lag(exact_index) OVER along)::DOUBLE AS risk_delta_vs_yesterday
FROM numbered
WINDOW along AS (PARTITION BY location ORDER BY position)
