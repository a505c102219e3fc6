-- uses: channel_freshness
WITH causes AS (
    SELECT run_id, channel, error AS main_error
    FROM channel_freshness
    WHERE state = 'failed' AND error IS NOT NULL
    GROUP BY run_id, channel, error
    QUALIFY row_number() OVER (PARTITION BY run_id, channel ORDER BY count(*) DESC, error) = 1
),
counted AS (
    SELECT run_id, channel, min(scheduled_at) AS scheduled_at, count(*) AS clients,
        count(*) FILTER (state = 'failed') AS failed_clients
    FROM channel_freshness
    GROUP BY run_id, channel
)
SELECT *
FROM counted LEFT JOIN causes USING (run_id, channel)
WHERE 2 * failed_clients >= clients
