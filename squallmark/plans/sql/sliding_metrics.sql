-- Every channel's metrics for every seven-day period that has data.
-- uses: paid_campaign_days, web_periods, current_leads
WITH paid AS (
    SELECT client_id, channel, report_date + ahead::INT AS period_end,
        coalesce(sum(spend), 0) AS spend, coalesce(sum(impressions), 0) AS impressions,
        coalesce(sum(click_count), 0) AS clicks, coalesce(sum(conversions), 0) AS conversions,
        coalesce(sum(reach_7d) FILTER (ahead = 0), 0) AS reach
    FROM (SELECT *, unnest(range(7)) AS ahead FROM paid_campaign_days)
    GROUP BY ALL
),
crm AS (
    SELECT client_id, (created_at AT TIME ZONE 'Asia/Kolkata')::DATE + ahead::INT AS period_end,
        count(*) AS leads, count(*) FILTER (stage IN ('mql', 'opportunity', 'won')) AS qualified,
        coalesce(sum(deal_value), 0) AS deals
    FROM (SELECT *, unnest(range(7)) AS ahead FROM current_leads)
    GROUP BY ALL
),
fractions (client_id, channel, period_end, metric, millionths, divisor) AS (
    SELECT client_id, channel, period_end, 'spend', (spend * 1000000)::HUGEINT, 1 FROM paid
    UNION ALL SELECT client_id, channel, period_end, 'cpa', (spend * 1000000)::HUGEINT, conversions
        FROM paid
    UNION ALL SELECT client_id, channel, period_end, 'conversions', conversions * 1000000, 1
        FROM paid
    UNION ALL SELECT client_id, channel, period_end, 'impressions', impressions * 1000000, 1
        FROM paid WHERE channel = 'paid_search'
    UNION ALL SELECT client_id, channel, period_end, 'clicks', clicks * 1000000, 1
        FROM paid WHERE channel = 'paid_search'
    UNION ALL SELECT client_id, channel, period_end, 'reach', reach * 1000000, 1
        FROM paid WHERE channel = 'paid_social'
    UNION ALL SELECT client_id, channel, period_end, 'ctr', clicks * 1000000, impressions
        FROM paid WHERE channel = 'paid_social'
    UNION ALL SELECT client_id, 'web', period_end, 'sessions', session_count * 1000000, 1
        FROM web_periods
    UNION ALL SELECT client_id, 'web', period_end, 'goal_completions', goal_completions * 1000000, 1
        FROM web_periods
    UNION ALL SELECT client_id, 'web', period_end, 'bounce_rate', bounces * 1000000, session_count
        FROM web_periods
    UNION ALL SELECT client_id, 'crm', period_end, 'new_leads', leads * 1000000, 1 FROM crm
    UNION ALL SELECT client_id, 'crm', period_end, 'mql_rate', qualified * 1000000, leads FROM crm
    UNION ALL SELECT client_id, 'crm', period_end, 'pipeline_value', (deals * 1000000)::HUGEINT, 1
        FROM crm
)
SELECT client_id, channel, metric,
    ((sign(millionths) * sign(divisor)
        * ((2 * abs(millionths) + abs(divisor)) // nullif(2 * abs(divisor), 0)))::DECIMAL(24, 0)
        * 0.000001)::DECIMAL(24, 6) AS value,
    period_end - 6 AS period_start, period_end
FROM fractions
