WITH bans AS (
    SELECT *, floor(mtime / 1800)::BIGINT * 1800 AS start, delivery <= 2 AS first_run
    FROM ban_log WHERE mtime IS NOT NULL
)
SELECT count(ban_key) AS count_ban_key,
       timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate,
       start::INTEGER AS mtime
FROM bans
WHERE first_run OR (start + 1800 <= (SELECT max(mtime) FROM bans WHERE first_run)) IS NOT TRUE
GROUP BY start
