SELECT location, latitude, longitude,
    ['temperature_2m_max', 'temperature_2m_min', 'precipitation_sum',
        'precipitation_probability_max', 'windspeed_10m_max', 'weathercode'] AS daily,
    'Asia/Kolkata' AS timezone, 7 AS past_days
FROM locations
