WITH errors AS (
    SELECT *, floor(mtime / 60)::BIGINT * 60 AS start,
           (SELECT max(mtime) FROM error_log WHERE delivery < message.delivery) AS watermark
    FROM error_log message WHERE mtime IS NOT NULL
)
SELECT related_app_id, child_app, summary, level, ip, start AS mtime,
       timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate, count(detail) AS cnt
FROM errors
WHERE (start + 60 <= watermark) IS NOT TRUE AND related_app_id IS NOT NULL
  AND child_app IS NOT NULL AND summary IS NOT NULL AND level IS NOT NULL AND ip IS NOT NULL
GROUP BY related_app_id, child_app, summary, level, ip, start
