-- uses: channel_freshness
WITH failures AS (
    SELECT *, lead(fetched_at) OVER along AS next_fetched_at, row_number() OVER along AS position,
        row_number() OVER along - row_number() OVER (
            PARTITION BY client_id, channel, state ORDER BY scheduled_at, run_id) AS outage
    FROM channel_freshness
    WINDOW along AS (PARTITION BY client_id, channel ORDER BY scheduled_at, run_id)
    QUALIFY state = 'failed'
)
SELECT client_id, channel, arg_min(run_id, position) AS first_run_id,
    min(scheduled_at) AS first_failed_at, max(scheduled_at) AS last_failed_at,
    count(*) AS failed_runs, sum(attempts)::BIGINT AS total_attempts,
    first(error ORDER BY times DESC, error) AS main_error,
    last(next_fetched_at ORDER BY position) AS recovered_at
FROM (
    SELECT *, count(error) OVER (PARTITION BY client_id, channel, outage, error) AS times
    FROM failures
)
GROUP BY client_id, channel, outage
