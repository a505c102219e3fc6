-- uses: paid_campaign_days
SELECT channel, campaign_id, count(*) AS day_count,
    regr_intercept(ln(click_count), ln(spend)) AS intercept,
    regr_slope(ln(click_count), ln(spend)) AS elasticity,
    if(count(DISTINCT click_count) > 1, regr_r2(ln(click_count), ln(spend)), NULL) AS r_squared
FROM paid_campaign_days
WHERE spend > 0 AND click_count > 0
GROUP BY ALL
HAVING day_count >= 28 AND count(DISTINCT spend) > 1
