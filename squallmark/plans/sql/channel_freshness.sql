WITH fetches AS (
    SELECT run_id, client_id, channel, attempt AS attempts,
        scheduled_at, fetched_at, error,
        CASE outcome WHEN 'partial' THEN 'partial'
            WHEN 'ok' THEN if(fetched_at > scheduled_at + INTERVAL 1 HOUR, 'late', 'fresh')
            ELSE 'failed' END AS state
    FROM channel_fetches
    QUALIFY row_number() OVER (PARTITION BY run_id, client_id, channel ORDER BY attempt DESC) = 1
)
SELECT *, state <> 'fresh' AS is_stale,
    max(fetched_at) FILTER (state IN ('fresh', 'late'))
        OVER (PARTITION BY client_id, channel ORDER BY scheduled_at) AS last_success_at
FROM fetches
