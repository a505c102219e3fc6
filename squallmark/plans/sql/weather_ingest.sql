-- uses: weather_ingest_lenient, weather_run_outcomes
SELECT *
FROM weather_ingest_lenient
WHERE pipeline_run_id IN (SELECT pipeline_run_id FROM weather_run_outcomes WHERE status = 'loaded')
