SELECT ip, count(*) AS errors, max(level) AS max_level, max(mtime) AS last_mtime,
       avg(level) AS mean_level
FROM (
    SELECT *, received_at >= TIMESTAMPTZ '2024-03-18 00:00:00Z' AS after_pause
    FROM error_history
    WHERE ip IS NOT NULL
    QUALIFY after_pause = max(after_pause) OVER (PARTITION BY ip))
GROUP BY ip
