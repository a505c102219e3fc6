-- uses: weather_ingest_lenient
SELECT *
FROM weather_ingest_lenient ANTI JOIN weather_readings USING (location, fetch_date)
QUALIFY row_number() OVER (
    PARTITION BY location, fetch_date
    ORDER BY ingested_at, pipeline_run_id) = 1
