WITH errors AS (SELECT ip, mtime FROM error_history WHERE ip IS NOT NULL AND mtime IS NOT NULL),
starts AS (
    SELECT ip, mtime FROM errors
    QUALIFY (mtime::BIGINT - lag(mtime) OVER (PARTITION BY ip ORDER BY mtime) <= 3600) IS NOT TRUE
)
SELECT ip, count(*) AS cnt, min(mtime) AS first_mtime, max(mtime) AS last_mtime
FROM errors
WHERE mtime >= (SELECT max(mtime) FROM starts WHERE starts.ip = errors.ip)
GROUP BY ip
