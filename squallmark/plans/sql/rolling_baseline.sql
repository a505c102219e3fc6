-- uses: wow_deltas
SELECT own.client_id, own.channel, own.metric, own.period_end, own.value,
    count(earlier.value) AS baseline_days, avg(earlier.value) AS baseline_mean,
    stddev_samp(earlier.value) * (min(earlier.value) < max(earlier.value))::INT AS baseline_stddev,
    (own.value - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM wow_deltas AS own
LEFT JOIN wow_deltas AS earlier
    ON own.client_id = earlier.client_id AND own.channel = earlier.channel
    AND own.metric = earlier.metric AND NOT earlier.is_stale
    AND earlier.period_end BETWEEN own.period_end - 28 AND own.period_end - 1
GROUP BY own.client_id, own.channel, own.metric, own.period_end, own.value
