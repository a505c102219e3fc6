WITH wanted AS (
    SELECT *, unnest(generate_series(DATE '2025-04-09', DATE '2025-06-25', INTERVAL 1 DAY))::DATE
        AS fetch_date
    FROM locations
),
missing AS (
    SELECT *,
        fetch_date - (row_number() OVER (PARTITION BY location ORDER BY fetch_date))::INT AS gap
    FROM wanted ANTI JOIN weather_readings USING (location, fetch_date)
)
SELECT location, fetch_date, latitude, longitude,
    min(fetch_date) OVER (PARTITION BY location, gap) AS gap_start,
    max(fetch_date) OVER (PARTITION BY location, gap) AS gap_end
FROM missing
