-- Every row of both advertising feeds in one schema.
SELECT 'paid_search' AS channel, campaign_id, report_date, client_id, location,
    (cost_micros::DECIMAL(24, 0) * 0.000001)::DECIMAL(24, 6) AS spend, impressions, click_count,
    conversions, NULL::BIGINT AS reach_7d, exported_at
FROM paid_search_feed
UNION ALL
SELECT 'paid_social', campaign_id, date_start, client_id, location,
    if(regexp_full_match(trim(spend, ' '), '-?[0-9]{1,12}(\.[0-9]{1,6})?'),
        try_cast(spend AS DECIMAL(24, 6)), NULL),
    impressions,
    if(actions IS NULL, NULL, coalesce(list_sum(
        [a.action_count FOR a IN actions IF a.action_type = 'link_click']), 0))::BIGINT,
    if(actions IS NULL, NULL, coalesce(list_sum(
        [a.action_count FOR a IN actions IF a.action_type = 'conversion']), 0))::BIGINT,
    reach_7d, exported_at
FROM paid_social_feed
