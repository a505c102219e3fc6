-- uses: channel_freshness
SELECT client_id, channel, run_id, scheduled_at, state, error, last_success_at,
    count(*) OVER same AS fetch_count, count(*) FILTER (state = 'failed') OVER same AS failed_count
FROM channel_freshness
WINDOW same AS (PARTITION BY client_id, channel)
QUALIFY row_number() OVER (same ORDER BY scheduled_at DESC, run_id DESC) = 1
