-- uses: campaign_weather, current_leads
WITH activity AS (
    SELECT client_id, report_date AS day, spend, risk_category, conversions FROM campaign_weather
    UNION ALL BY NAME
    SELECT DISTINCT client_id, (started_at AT TIME ZONE 'Asia/Kolkata')::DATE AS day, session_id,
        goal_completions
    FROM web_sessions WHERE regexp_full_match(medium, ' *[oO][rR][gG][aA][nN][iI][cC] *')
    UNION ALL BY NAME
    SELECT client_id, (created_at AT TIME ZONE 'Asia/Kolkata')::DATE AS day, lead_id, deal_value
    FROM current_leads
),
months AS (
    SELECT client_id, date_trunc('month', day)::DATE AS month,
        coalesce(sum(spend), 0)::DECIMAL(24, 6) AS spend,
        coalesce(sum(spend) FILTER (risk_category = 'HIGH'), 0)::DECIMAL(24, 6) AS high_risk_spend,
        coalesce(sum(deal_value), 0)::DECIMAL(24, 6) AS pipeline_value,
        coalesce(sum(conversions), 0)::BIGINT AS conversions, count(session_id) AS organic_sessions,
        coalesce(sum(goal_completions), 0)::BIGINT AS organic_goals, count(lead_id) AS new_leads
    FROM activity
    GROUP BY ALL
),
best AS (
    SELECT client_id, date_trunc('month', report_date)::DATE AS month, channel AS top_channel,
        campaign_id AS top_campaign_id
    FROM campaign_weather
    GROUP BY client_id, month, channel, campaign_id
    QUALIFY row_number() OVER (
        PARTITION BY client_id, month
        ORDER BY coalesce(sum(conversions), 0) DESC, channel, campaign_id) = 1
)
SELECT own.*, own.spend / nullif(monthly_budget, 0) AS budget_used,
    own.spend / nullif(own.conversions, 0) AS cpa,
    (cpa - prior_cpa) / nullif(abs(prior_cpa), 0) AS cpa_change, top_channel, top_campaign_id
FROM months AS own
JOIN workspaces USING (client_id)
LEFT JOIN best USING (client_id, month)
LEFT JOIN (
    SELECT client_id, (month + INTERVAL 1 MONTH)::DATE AS month,
        spend / nullif(conversions, 0) AS prior_cpa
    FROM months
) USING (client_id, month)
