-- uses: anomaly_flags
WITH episodes AS (
    SELECT client_id, channel, metric, count(*) AS episodes, max(days) AS longest_episode
    FROM (
        SELECT client_id, channel, metric, start, count(*) AS days
        FROM (
            SELECT *, period_end - (row_number() OVER (
                PARTITION BY client_id, channel, metric ORDER BY period_end))::INT AS start
            FROM anomaly_flags WHERE is_anomaly
        )
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT client_id, channel, metric, count(*) AS compared_days,
    count(*) FILTER (is_anomaly) AS flagged_days, flagged_days / compared_days AS flagged_share,
    coalesce(max(episodes.episodes), 0) AS episodes,
    coalesce(max(longest_episode), 0) AS longest_episode,
    count(*) FILTER (abs(value - prior_value) >= 0.2 * abs(prior_value)) AS flagged_at_20,
    count(*) FILTER (abs(value - prior_value) >= 0.3 * abs(prior_value)) AS flagged_at_30,
    count(*) FILTER (abs(value - prior_value) >= 0.5 * abs(prior_value)) AS flagged_at_50
FROM anomaly_flags LEFT JOIN episodes USING (client_id, channel, metric)
WHERE rel_change IS NOT NULL
GROUP BY client_id, channel, metric
