-- uses: paid_campaign_days
SELECT *, spend / nullif(conversions, 0) AS cpa,
    prior_spend / nullif(prior_conversions, 0) AS prior_cpa,
    (spend - prior_spend) / nullif(abs(prior_spend), 0) AS spend_change,
    (conversions - prior_conversions) / nullif(abs(prior_conversions), 0) AS conversions_change
FROM (
    SELECT client_id, coalesce(channel, 'all') AS channel,
        coalesce(sum(spend) FILTER (is_current), 0)::DECIMAL(24, 6) AS spend,
        coalesce(sum(spend) FILTER (NOT is_current), 0)::DECIMAL(24, 6) AS prior_spend,
        coalesce(sum(conversions) FILTER (is_current), 0)::BIGINT AS conversions,
        coalesce(sum(conversions) FILTER (NOT is_current), 0)::BIGINT AS prior_conversions
    FROM (SELECT *, report_date >= DATE '2025-05-24' AS is_current FROM paid_campaign_days) AS days
    WHERE report_date BETWEEN DATE '2025-05-24' - 32 AND DATE '2025-06-24'
    GROUP BY client_id, ROLLUP (days.channel)
)
