-- uses: paid_campaign_days
WITH calendar AS (
    SELECT client_id, monthly_budget,
        unnest(generate_series(DATE '2025-05-01', DATE '2025-06-24', INTERVAL 1 DAY))::DATE AS today
    FROM workspaces
    WHERE monthly_budget > 0
)
SELECT calendar.client_id, today AS report_date,
    coalesce(sum(spend) FILTER (days.report_date = today), 0)::DECIMAL(24, 6) AS day_spend,
    coalesce(sum(spend), 0)::DECIMAL(24, 6) AS month_spend,
    month_spend / (monthly_budget * day(today) / day(last_day(today))) AS pace,
    CASE
        WHEN 10 * month_spend * day(last_day(today)) >= 13 * monthly_budget * day(today) THEN 'over'
        WHEN 10 * month_spend * day(last_day(today)) <= 7 * monthly_budget * day(today) THEN 'under'
        ELSE 'on_track' END AS pace_status
FROM calendar
LEFT JOIN paid_campaign_days AS days ON days.client_id = calendar.client_id
    AND days.report_date BETWEEN date_trunc('month', today) AND today
GROUP BY calendar.client_id, today, monthly_budget
