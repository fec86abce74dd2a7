WITH marked AS (
    SELECT *, mtime::BIGINT - lag(mtime) OVER (PARTITION BY ip ORDER BY mtime) > 300 AS breaks
    FROM error_history WHERE ip IS NOT NULL AND mtime IS NOT NULL
)
SELECT ip, min(mtime)::BIGINT AS session_start, max(mtime)::BIGINT + 300 AS session_end,
       count(*) AS errors, max(level) AS max_level
FROM (SELECT *, sum(IF(breaks, 1, 0)) OVER (PARTITION BY ip ORDER BY mtime) AS run FROM marked)
GROUP BY ip, run
