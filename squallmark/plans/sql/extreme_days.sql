-- uses: scored_readings
SELECT location,
    list(day ORDER BY day.campaign_risk_index DESC, day.fetch_date)[:3] AS top_3_worst_days,
    list(day ORDER BY day.campaign_risk_index, day.fetch_date)[:3] AS top_3_best_days
FROM (
    SELECT location, struct_pack(fetch_date, campaign_risk_index, risk_category) AS day
    FROM scored_readings
    WHERE fetch_date >= DATE '2025-05-26' AND campaign_risk_index IS NOT NULL
)
GROUP BY location
