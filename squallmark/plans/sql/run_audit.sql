-- uses: scored_readings
SELECT pipeline_run_id, (min(ingested_at) AT TIME ZONE 'UTC')::DATE AS run_date,
    count(DISTINCT location) AS locations_loaded,
    if(locations_loaded >= 5, 'OK', format('WARNING — only {}/5 locations', locations_loaded))
        AS location_coverage,
    count(*) AS total_rows,
    (2000 * (total_rows - count(campaign_risk_index)) + total_rows) // (2 * total_rows) / 10
        AS risk_null_rate_pct,
    (2000 * (total_rows - count(precipitation_mm)) + total_rows) // (2 * total_rows) / 10
        AS precip_null_rate_pct,
    min(fetch_date) AS earliest_fetch_date, max(fetch_date) AS latest_fetch_date,
    latest_fetch_date - earliest_fetch_date + 1 AS days_covered
FROM scored_readings
GROUP BY pipeline_run_id
ORDER BY min(ingested_at) DESC, pipeline_run_id
LIMIT 10
