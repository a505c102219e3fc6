-- uses: scored_readings
SELECT * FROM scored_readings WHERE fetch_date >= DATE '2025-05-26'
