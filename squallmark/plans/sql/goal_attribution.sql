WITH visits AS (
    SELECT DISTINCT client_id, session_id, started_at, goal_completions AS goals,
        coalesce('visitor ' || visitor_id, 'session ' || session_id) AS who,
        coalesce(nullif(translate(trim(medium, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS medium
    FROM web_sessions
),
paths AS (
    SELECT step.session_id, goal.goals, step.session_id = goal.session_id AS is_last,
        row_number() OVER (path ORDER BY step.started_at, step.session_id) = 1 AS is_first,
        count(*) OVER path AS steps
    FROM visits AS goal JOIN visits AS step USING (client_id, who)
    WHERE goal.goals > 0
        AND (step.started_at, step.session_id) <= (goal.started_at, goal.session_id)
    WINDOW path AS (PARTITION BY goal.session_id)
)
SELECT client_id, medium, count(DISTINCT session_id) AS session_count,
    coalesce(sum(paths.goals) FILTER (is_first), 0)::BIGINT AS first_touch_goals,
    coalesce(sum(paths.goals) FILTER (is_last), 0)::BIGINT AS last_touch_goals,
    coalesce(sum(paths.goals / steps), 0) AS even_split_goals
FROM visits LEFT JOIN paths USING (session_id)
GROUP BY ALL
