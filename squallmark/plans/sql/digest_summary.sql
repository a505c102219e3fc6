-- uses: shown_changes
WITH by_metric AS (
    SELECT run_id, client_id, metric, sum(value) AS total, bool_or(is_stale) AS is_stale,
        if(bool_or(value IS NOT NULL AND prior_value IS NULL), NULL,
            sum(prior_value) FILTER (value IS NOT NULL)) AS prior_total
    FROM shown_changes
    WHERE metric IN ('spend', 'conversions')
    GROUP BY ALL
),
totals AS (
    SELECT run_id, client_id, bool_or(is_stale) AS is_stale,
        max(total) FILTER (metric = 'spend') AS spend,
        max(prior_total) FILTER (metric = 'spend') AS prior_spend,
        max(total) FILTER (metric = 'conversions') AS conversions,
        max(prior_total) FILTER (metric = 'conversions') AS prior_conversions,
        prior_spend / nullif(prior_conversions, 0) AS prior_cpa
    FROM by_metric
    GROUP BY run_id, client_id
)
SELECT run_id, client_id, spend::DECIMAL(24, 6) AS total_spend,
    conversions::DECIMAL(24, 6) AS total_conversions, spend / nullif(conversions, 0) AS blended_cpa,
    (spend - prior_spend) / nullif(abs(prior_spend), 0) AS spend_change,
    (conversions - prior_conversions) / nullif(abs(prior_conversions), 0) AS conversions_change,
    (blended_cpa - prior_cpa) / nullif(abs(prior_cpa), 0) AS cpa_change, is_stale
FROM totals
