WITH places AS (
    SELECT fetch_date, count(*) AS stored, count(DISTINCT pipeline_run_id) AS versions,
        count(DISTINCT (ingested_at AT TIME ZONE 'UTC')::DATE) AS load_days
    FROM weather_readings
    GROUP BY fetch_date, location
)
SELECT fetch_date, sum(stored)::BIGINT AS stored_rows, count(*) AS location_count,
    sum(stored - versions)::BIGINT AS exact_copies,
    sum(versions - load_days)::BIGINT AS same_day_reloads,
    sum(load_days - 1)::BIGINT AS refreshes, max(versions) AS max_versions
FROM places
GROUP BY fetch_date
