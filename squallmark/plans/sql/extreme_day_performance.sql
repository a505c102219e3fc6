-- uses: campaign_weather
WITH lists AS (
    SELECT channel, campaign_id, count(*) AS scored_days,
        list(day ORDER BY campaign_risk_index DESC, report_date)[:3] AS worst,
        list(day ORDER BY campaign_risk_index, report_date)[:3] AS best
    FROM campaign_weather AS day
    WHERE click_count > 0 AND conversions IS NOT NULL AND campaign_risk_index IS NOT NULL
    GROUP BY ALL
    HAVING scored_days >= 6
)
SELECT channel, campaign_id, scored_days, [d.report_date FOR d IN worst] AS worst_dates,
    [d.report_date FOR d IN best] AS best_dates,
    list_sum([d.conversions FOR d IN worst]) / list_sum([d.click_count FOR d IN worst])
        AS worst_rate,
    list_sum([d.conversions FOR d IN best]) / list_sum([d.click_count FOR d IN best]) AS best_rate,
    worst_rate < best_rate AS dipped
FROM lists
