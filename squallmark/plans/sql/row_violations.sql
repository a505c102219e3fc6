-- uses: scored_landed_days
WITH broken AS (
    SELECT pipeline_run_id, location, 1 AS position, 'null_date' AS rule, count(*) AS bad_rows,
        NULL::DOUBLE[] AS bad_values
    FROM scored_landed_days WHERE fetch_date IS NULL GROUP BY pipeline_run_id, location
    UNION ALL
    SELECT pipeline_run_id, location, 2, 'score_out_of_range', count(*),
        list(campaign_risk_index ORDER BY day_index)
    FROM scored_landed_days WHERE campaign_risk_index NOT BETWEEN 0 AND 1
    GROUP BY pipeline_run_id, location
    UNION ALL
    SELECT pipeline_run_id, location, 3, 'duplicate_date',
        count(fetch_date) - count(DISTINCT fetch_date) AS extra, NULL
    FROM scored_landed_days GROUP BY pipeline_run_id, location HAVING extra > 0
)
SELECT pipeline_run_id, location, rule, bad_rows, bad_values,
    position = min(position) OVER (PARTITION BY pipeline_run_id, location) AS is_first
FROM broken
