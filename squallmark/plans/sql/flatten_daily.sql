-- uses: payload_cells
SELECT pipeline_run_id, location, day_index,
    max(try_cast(cell AS DATE))
        FILTER (name = 'time' AND regexp_full_match(cell, '\d{4}-\d\d-\d\d')) AS fetch_date,
    max(number) FILTER (name = 'temperature_2m_max') AS max_temp_c,
    max(number) FILTER (name = 'temperature_2m_min') AS min_temp_c,
    max(number) FILTER (name = 'precipitation_sum') AS precipitation_mm,
    max(number) FILTER (name = 'precipitation_probability_max') AS precipitation_prob,
    max(number) FILTER (name = 'windspeed_10m_max') AS windspeed_kmh,
    max(number) FILTER (name = 'weathercode') AS weathercode,
    received_at AS ingested_at
FROM payload_cells
GROUP BY ALL
