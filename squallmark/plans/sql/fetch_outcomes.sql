-- uses: deciding_attempts
SELECT pipeline_run_id, location, outcome, attempt AS attempts, status, received_at,
    [0, 2, 6][attempt] AS wait_seconds
FROM deciding_attempts
