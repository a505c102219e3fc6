-- uses: deciding_attempts, weather_ingest_lenient
WITH sizes AS (
    SELECT pipeline_run_id, location, count(*) AS days FROM weather_ingest_lenient GROUP BY ALL
),
runs AS (
    SELECT pipeline_run_id, count(*) AS locations_requested,
        count(*) FILTER (outcome = 'ok') AS locations_fetched,
        coalesce(list(location ORDER BY location) FILTER (outcome <> 'ok'), [])
            AS skipped_locations,
        count(*) FILTER (outcome = 'ok' AND days IS NULL) AS invalid_payloads,
        sum(days)::BIGINT AS days
    FROM deciding_attempts LEFT JOIN sizes USING (pipeline_run_id, location)
    GROUP BY pipeline_run_id
)
SELECT pipeline_run_id,
    CASE WHEN locations_fetched = 0 THEN 'all_fetches_failed'
        WHEN invalid_payloads > 0 THEN 'validation_failed' ELSE 'loaded' END AS status,
    if(status = 'loaded', 0, 1) AS exit_code, locations_requested, locations_fetched,
    skipped_locations, invalid_payloads, if(status = 'loaded', days, 0) AS rows_written
FROM runs
