-- uses: campaign_weather
SELECT *, spend / nullif(conversions, 0) AS cpa,
    conversions / nullif(click_count, 0) AS conversion_rate
FROM (
    SELECT client_id, channel, coalesce(risk_category, 'UNKNOWN') AS risk_category,
        count(*) AS campaign_days, coalesce(sum(spend), 0)::DECIMAL(24, 6) AS spend,
        coalesce(sum(click_count), 0)::BIGINT AS click_count,
        coalesce(sum(conversions), 0)::BIGINT AS conversions
    FROM campaign_weather
    GROUP BY ALL
)
