-- Each day's conversion rate relative to its campaign's, where weather and category are known.
-- uses: campaign_weather
SELECT *, conversions * sum(click_count) OVER campaign
    / nullif(click_count * sum(conversions) OVER campaign, 0) AS relative_rate
FROM campaign_weather
WHERE click_count > 0 AND conversions >= 0
WINDOW campaign AS (PARTITION BY channel, campaign_id)
QUALIFY relative_rate IS NOT NULL AND has_weather AND category IS NOT NULL
