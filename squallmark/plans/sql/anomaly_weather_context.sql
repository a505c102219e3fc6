-- uses: anomaly_flags, campaign_weather
SELECT flags.client_id, flags.channel, metric, period_end, rel_change,
    count(*) FILTER (report_date > period_end - 7) AS exposures,
    weighted_avg(campaign_risk_index, if(report_date > period_end - 7, spend, NULL))
        AS weighted_risk,
    count(*) FILTER (report_date <= period_end - 7) AS prior_exposures,
    weighted_avg(campaign_risk_index, if(report_date <= period_end - 7, spend, NULL))
        AS prior_weighted_risk
FROM anomaly_flags AS flags
LEFT JOIN campaign_weather AS days
    ON days.client_id = flags.client_id AND days.channel = flags.channel AND spend > 0
    AND campaign_risk_index IS NOT NULL AND report_date BETWEEN period_end - 13 AND period_end
WHERE is_anomaly AND metric IN ('conversions', 'cpa')
GROUP BY ALL
