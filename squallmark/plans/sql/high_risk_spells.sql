-- uses: latest_observations
WITH steps AS (
    SELECT *, fetch_date - lag(fetch_date) OVER (PARTITION BY location ORDER BY fetch_date) AS step
    FROM latest_observations
    WHERE risk_category = 'HIGH'
),
spells AS (
    SELECT *, count(*) FILTER (step > 1) OVER (PARTITION BY location ORDER BY fetch_date) AS spell
    FROM steps
)
SELECT location, min(fetch_date) AS first_date, max(fetch_date) AS last_date,
    count(*) AS day_count, max(campaign_risk_index) AS peak_risk_index,
    first(fetch_date ORDER BY campaign_risk_index DESC, fetch_date) AS peak_date,
    max(step) FILTER (step > 1) AS days_since_previous
FROM spells
GROUP BY location, spell
