WITH windows AS (
    SELECT child_app, floor(mtime / 300)::BIGINT * 300 AS window_start, count(*) AS errors
    FROM error_history WHERE child_app IS NOT NULL AND mtime IS NOT NULL GROUP BY ALL
)
SELECT w.*, coalesce(sum(p.errors), 0)::BIGINT AS previous_hour
FROM windows w
LEFT JOIN windows p ON p.child_app = w.child_app
                   AND p.window_start BETWEEN w.window_start - 3600 AND w.window_start - 300
WHERE w.errors >= 5
GROUP BY ALL
HAVING 4 * w.errors > previous_hour
