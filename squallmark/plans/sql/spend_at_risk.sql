-- uses: paid_campaign_days, latest_observations
WITH targets AS (SELECT DISTINCT client_id, unnest(target_locations) AS location FROM workspaces),
spent AS (
    SELECT client_id, location, sum(spend) AS spend
    FROM paid_campaign_days
    WHERE report_date BETWEEN DATE '2025-06-18' AND DATE '2025-06-24'
    GROUP BY ALL
),
coming AS (
    SELECT * FROM latest_observations
    WHERE fetch_date BETWEEN DATE '2025-06-25' AND DATE '2025-07-01'
)
SELECT client_id, location, count(campaign_risk_index) AS scored_days,
    count(*) FILTER (risk_category = 'HIGH') AS high_days,
    min(fetch_date) FILTER (risk_category = 'HIGH') AS first_high_date,
    coalesce(max(spend), 0)::DECIMAL(24, 6) AS last_week_spend,
    last_week_spend::DOUBLE * high_days / 7 AS exposed_spend
FROM targets LEFT JOIN spent USING (client_id, location) LEFT JOIN coming USING (location)
WHERE location IS NOT NULL
GROUP BY client_id, location
