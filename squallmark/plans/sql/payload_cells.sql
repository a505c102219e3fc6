-- Every element of the required arrays of each fetched, well-formed payload.
-- uses: deciding_attempts, payload_violations
WITH arrays AS (
    SELECT *, json_extract_string(json_extract(daily, '$.' || name), '$[*]') AS cells
    FROM (
        SELECT *, unnest(['time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
            'precipitation_probability_max', 'windspeed_10m_max', 'weathercode']) AS name
        FROM deciding_attempts
        ANTI JOIN payload_violations USING (pipeline_run_id, location, attempt)
        WHERE outcome = 'ok'
    )
)
SELECT *,
    if(regexp_full_match(cell, ' *[-+0-9.eE]+ *') AND isfinite(try_cast(cell AS DOUBLE)),
        try_cast(cell AS DOUBLE), NULL) AS number
FROM (
    SELECT pipeline_run_id, location, received_at, name, unnest(cells) AS cell,
        (generate_subscripts(cells, 1) - 1)::INT AS day_index
    FROM arrays
)
