-- uses: request_table, missing_dates
SELECT location, request_table.latitude, request_table.longitude, daily, timezone,
    min(fetch_date) AS start_date, max(fetch_date) AS end_date, count(*) AS missing_days
FROM request_table JOIN missing_dates USING (location)
GROUP BY location, request_table.latitude, request_table.longitude, daily, timezone, gap_start
