WITH recount AS (
    SELECT count(ban_key) AS count_ban_key, floor(mtime / 1800)::BIGINT * 1800 AS start
    FROM ban_history WHERE mtime IS NOT NULL GROUP BY start
)
SELECT count_ban_key,
       timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate, start AS mtime
FROM recount
UNION ALL
SELECT * FROM stored_ban_alarms WHERE mtime NOT IN (SELECT start FROM recount)
