-- The attempt that ended each request, and the request's outcome.
-- uses: parsed_responses
SELECT *,
    CASE WHEN status IN (400, 401, 403, 404, 422) THEN 'rejected'
        WHEN status IS NULL OR status >= 400 THEN 'exhausted'
        WHEN body_type IS DISTINCT FROM 'OBJECT' OR daily_type <> 'OBJECT'
            OR json_type(daily, '$.time') <> 'ARRAY' THEN 'unreadable'
        ELSE 'ok' END AS outcome
FROM parsed_responses
WHERE attempt BETWEEN 1 AND 3
QUALIFY row_number() OVER (
    PARTITION BY pipeline_run_id, location
    ORDER BY if(outcome = 'exhausted', 10 - attempt, attempt)) = 1
