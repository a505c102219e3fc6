-- uses: parsed_responses
WITH fields AS (
    SELECT *, json_type(daily, '$.' || name) AS kind,
        if(kind = 'ARRAY', json_array_length(daily, '$.' || name)::INT, NULL) AS length,
        json_array_length(daily, '$.time')::INT AS days
    FROM parsed_responses, unnest(['time', 'temperature_2m_max', 'temperature_2m_min',
        'precipitation_sum', 'precipitation_probability_max', 'windspeed_10m_max', 'weathercode'])
        WITH ORDINALITY AS required (name, position)
    WHERE status < 400
),
bodies AS (
    SELECT pipeline_run_id, location, attempt, body_type, daily_type, days,
        string_agg(name, ',' ORDER BY position) FILTER (kind IS NULL) AS absent,
        first(struct_pack(name, length) ORDER BY position) FILTER (length IS DISTINCT FROM days)
            AS uneven
    FROM fields
    GROUP BY ALL
)
SELECT pipeline_run_id, location, attempt,
    CASE WHEN body_type IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN daily_type IS DISTINCT FROM 'OBJECT' THEN 'missing_daily'
        WHEN absent IS NOT NULL THEN 'missing_fields'
        WHEN coalesce(days, 0) = 0 THEN 'empty_series'
        WHEN uneven IS NOT NULL THEN 'length_mismatch' END AS rule,
    CASE rule WHEN 'missing_fields' THEN absent WHEN 'length_mismatch' THEN uneven.name END
        AS field_names,
    if(rule = 'length_mismatch', days, NULL) AS expected_length,
    if(rule = 'length_mismatch', uneven.length, NULL) AS actual_length
FROM bodies
WHERE rule IS NOT NULL
