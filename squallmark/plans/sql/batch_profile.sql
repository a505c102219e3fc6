-- uses: weather_ingest_lenient, payload_cells
WITH junk AS (
    SELECT pipeline_run_id, location, count(cell) - count(number) AS coerced_values
    FROM payload_cells
    WHERE name <> 'time'
    GROUP BY ALL
)
SELECT pipeline_run_id, location, count(*) AS row_count, count(campaign_risk_index) AS scored_rows,
    round(avg(campaign_risk_index::DECIMAL(28, 9))::DECIMAL(28, 11), 3)::DOUBLE AS avg_risk_index,
    coerced_values, (sum(count(*)) OVER (PARTITION BY pipeline_run_id))::BIGINT AS run_row_count
FROM weather_ingest_lenient JOIN junk USING (pipeline_run_id, location)
GROUP BY pipeline_run_id, location, coerced_values
