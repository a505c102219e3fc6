-- uses: scored_readings
SELECT *
FROM scored_readings
QUALIFY row_number() OVER (
    PARTITION BY location, fetch_date
    ORDER BY ingested_at DESC, pipeline_run_id DESC) = 1
