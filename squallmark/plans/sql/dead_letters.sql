-- uses: deciding_attempts, payload_violations, row_violations
SELECT pipeline_run_id, location, attempt, received_at,
    CASE WHEN outcome = 'unreadable' THEN 'fetch' WHEN shape.rule IS NOT NULL THEN 'payload'
        ELSE 'rows' END AS stage,
    coalesce(nullif(outcome, 'ok'), shape.rule, content.rule) AS rule, body
FROM deciding_attempts
LEFT JOIN payload_violations AS shape USING (pipeline_run_id, location, attempt)
LEFT JOIN (SELECT * FROM row_violations WHERE is_first) AS content USING (pipeline_run_id, location)
WHERE outcome = 'unreadable' OR outcome = 'ok' AND coalesce(shape.rule, content.rule) IS NOT NULL
