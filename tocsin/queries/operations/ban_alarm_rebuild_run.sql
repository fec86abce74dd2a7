WITH bans AS (
    SELECT *, floor(mtime / 1800)::BIGINT * 1800 AS start, delivery <= 2 AS first_run
    FROM ban_log WHERE mtime IS NOT NULL
),
counts AS (
    SELECT 'old' AS target, count(ban_key) AS count_ban_key, start
    FROM bans WHERE first_run GROUP BY start
    UNION ALL
    SELECT 'new', count(ban_key), start
    FROM bans WHERE (start + 1800 <= (SELECT max(mtime) FROM bans WHERE first_run)) IS NOT TRUE
    GROUP BY start HAVING NOT bool_and(first_run)
)
SELECT target, count_ban_key,
       timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate,
       start::INTEGER AS mtime
FROM counts
