WITH served AS (
    SELECT DISTINCT client_id, digest_runs.period_end
    FROM metric_snapshots JOIN digest_runs USING (run_id)
    WHERE completed_at IS NOT NULL
),
due AS (
    SELECT client_id, unnest(generate_series(
        min(period_end), (SELECT max(period_end) FROM digest_runs), INTERVAL 1 DAY))::DATE
        AS period_end
    FROM metric_snapshots SEMI JOIN workspaces USING (client_id)
    GROUP BY client_id
)
SELECT client_id, period_end,
    (SELECT CASE WHEN count(*) = 0 THEN 'no_run' WHEN count(completed_at) = 0 THEN 'run_incomplete'
        ELSE 'no_data' END
        FROM digest_runs WHERE digest_runs.period_end = due.period_end) AS reason,
    (SELECT max(earlier.period_end) FROM served AS earlier
        WHERE earlier.client_id = due.client_id AND earlier.period_end < due.period_end)
        AS last_served
FROM due ANTI JOIN served USING (client_id, period_end)
