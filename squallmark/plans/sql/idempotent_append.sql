-- uses: scored_readings, weather_ingest_lenient
SELECT * FROM scored_readings
UNION ALL
SELECT * FROM weather_ingest_lenient
ANTI JOIN weather_readings USING (pipeline_run_id, location, fetch_date)
