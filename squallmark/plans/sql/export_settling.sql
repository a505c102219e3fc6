-- uses: paid_exports, paid_campaign_days
SELECT channel, ((exported_at AT TIME ZONE 'Asia/Kolkata')::DATE - report_date)::INT AS age_days,
    count(*) AS exports,
    count(*) FILTER (said.spend IS DISTINCT FROM settled.spend
        OR said.conversions IS DISTINCT FROM settled.conversions) AS restated,
    sum(abs(said.spend - settled.spend))
        / nullif(sum(abs(settled.spend)) FILTER (said.spend IS NOT NULL), 0) AS spend_error,
    sum(abs(said.conversions - settled.conversions))
        / nullif(sum(abs(settled.conversions)) FILTER (said.conversions IS NOT NULL), 0)
        AS conversions_error
FROM (SELECT DISTINCT * FROM paid_exports) AS said
JOIN paid_campaign_days AS settled USING (channel, campaign_id, report_date)
GROUP BY ALL
