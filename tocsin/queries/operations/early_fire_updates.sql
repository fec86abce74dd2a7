WITH bans AS (
    SELECT *, floor(mtime / 1800)::BIGINT * 1800 AS start,
           (SELECT max(mtime) FROM ban_log WHERE delivery < message.delivery) AS watermark
    FROM ban_log message WHERE mtime IS NOT NULL
)
SELECT delivery,
       (sum(count(ban_key)) OVER (PARTITION BY start ORDER BY delivery))::BIGINT AS count_ban_key,
       timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate,
       start::INTEGER AS mtime
FROM bans
WHERE (start + 1800 <= watermark) IS NOT TRUE
GROUP BY delivery, start
