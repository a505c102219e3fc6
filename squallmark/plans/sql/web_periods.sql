SELECT client_id, (started_at AT TIME ZONE 'Asia/Kolkata')::DATE + ahead::INT AS period_end,
    count(*) AS session_count, count(*) FILTER (bounced) AS bounces,
    coalesce(sum(goal_completions), 0)::BIGINT AS goal_completions,
    bounces / session_count AS bounce_rate
FROM (SELECT *, unnest(range(7)) AS ahead FROM (SELECT DISTINCT * FROM web_sessions))
WHERE regexp_full_match(medium, ' *[oO][rR][gG][aA][nN][iI][cC] *')
GROUP BY client_id, period_end
