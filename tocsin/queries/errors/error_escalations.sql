WITH marked AS (
    SELECT *, level < lag(level) OVER host OR mtime::BIGINT - lag(mtime) OVER host > 300 AS breaks
    FROM (SELECT DISTINCT ip, mtime, msg_id, level FROM error_history
          WHERE ip IS NOT NULL AND mtime IS NOT NULL AND level BETWEEN 1 AND 5)
    WINDOW host AS (PARTITION BY ip ORDER BY mtime, msg_id)
),
numbered AS (
    SELECT *, sum(IF(breaks, 1, 0)) OVER (PARTITION BY ip ORDER BY mtime, msg_id) AS run
    FROM marked
)
SELECT ip, arg_min(msg_id, (mtime, msg_id)) AS first_msg_id,
       min(mtime) AS first_mtime, max(mtime) AS last_mtime,
       min(level) AS from_level, max(level) AS to_level, count(*) AS errors
FROM numbered
GROUP BY ip, run
HAVING to_level - from_level >= 2
