-- uses: paid_campaign_days
WITH campaigns AS (
    SELECT client_id, channel, campaign_id,
        (coalesce(sum(conversions) FILTER (is_current), 0)
            - coalesce(sum(conversions) FILTER (NOT is_current), 0))::BIGINT AS conversions_change,
        (coalesce(sum(spend) FILTER (is_current), 0)
            - coalesce(sum(spend) FILTER (NOT is_current), 0))::DECIMAL(24, 6) AS spend_change
    FROM (SELECT *, report_date >= DATE '2025-06-18' AS is_current FROM paid_campaign_days)
    WHERE report_date BETWEEN DATE '2025-06-11' AND DATE '2025-06-24'
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (own ORDER BY abs(conversions_change) DESC, campaign_id))::INT AS place,
    (sum(conversions_change) OVER own)::BIGINT AS channel_change,
    abs(conversions_change) / sum(abs(conversions_change)) OVER own AS movement_share
FROM campaigns
WHERE conversions_change <> 0
WINDOW own AS (PARTITION BY client_id, channel)
QUALIFY place <= 3
