WITH records AS (
    SELECT ban_key, floor(mtime / 1800)::BIGINT * 1800 AS start,
           max(mtime) OVER (ORDER BY msg_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM (SELECT DISTINCT * FROM ban_history WHERE mtime IS NOT NULL)
)
SELECT start AS mtime, timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate,
       count(ban_key) FILTER ((start + 1800 <= watermark) IS NOT TRUE) AS on_time_count,
       count(ban_key) AS count_ban_key
FROM records
GROUP BY start
HAVING count_ban_key > on_time_count
