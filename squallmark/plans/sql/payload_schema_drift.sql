-- uses: parsed_responses
WITH bodies AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_on, daily,
        ['time', 'temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
            'precipitation_probability_max', 'windspeed_10m_max', 'weathercode'] AS required
    FROM parsed_responses
    WHERE status < 400 AND daily IS NOT NULL
),
names AS (
    SELECT DISTINCT received_on, unnest(required || json_keys(daily)) AS field_name FROM bodies
)
SELECT received_on, field_name, list_contains(required, field_name) AS is_required,
    count(*) AS payloads, count(json_type(daily, '/' || field_name)) AS present,
    count(*) FILTER (json_type(daily, '/' || field_name) <> 'ARRAY') AS non_arrays
FROM names JOIN bodies USING (received_on)
GROUP BY ALL
