-- uses: scored_readings
SELECT DISTINCT * FROM scored_readings
