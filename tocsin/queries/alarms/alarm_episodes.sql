WITH alarming AS (
    SELECT child_app, ip, floor(mtime / 60)::BIGINT * 60 AS start, count(*) AS n
    FROM error_history WHERE child_app IS NOT NULL AND ip IS NOT NULL AND mtime IS NOT NULL
    GROUP BY ALL HAVING n >= 3
),
marked AS (
    SELECT *, lag(start) OVER (PARTITION BY child_app, ip ORDER BY start) AS before FROM alarming
),
numbered AS (
    SELECT *, count(*) FILTER (before IS DISTINCT FROM start - 60)
                       OVER (PARTITION BY child_app, ip ORDER BY start) AS episode
    FROM marked
)
SELECT child_app, ip, min(start) AS opened_at, max(start) + 60 AS closed_at,
       sum(n)::BIGINT AS errors, max(n) AS peak_errors,
       first(start ORDER BY n DESC, start) AS peak_at
FROM numbered
GROUP BY child_app, ip, episode
