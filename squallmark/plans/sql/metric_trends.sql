-- uses: wow_deltas
SELECT client_id, channel, metric, count(*) AS week_count,
    list(struct_pack(period_end, value) ORDER BY period_end) AS points,
    regr_slope(value, (period_end - DATE '2025-01-04') / 7) AS slope_per_week
FROM wow_deltas
WHERE dayname(period_end) = 'Saturday' AND value IS NOT NULL AND NOT is_stale
GROUP BY ALL
HAVING week_count >= 4
