-- uses: latest_observations, weather_ingest_lenient
SELECT * EXCLUDE (is_stored),
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER day THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM (
    SELECT *, true AS is_stored FROM latest_observations
    UNION ALL
    SELECT *, false FROM weather_ingest_lenient
)
WINDOW day AS (PARTITION BY location, fetch_date)
QUALIFY row_number() OVER (day ORDER BY ingested_at DESC, pipeline_run_id DESC, is_stored DESC) = 1
