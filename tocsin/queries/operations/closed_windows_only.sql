WITH errors AS (
    SELECT *, floor(mtime / 300)::BIGINT * 300 AS window_start,
           max(mtime) OVER () AS final_watermark,
           (SELECT max(mtime) FROM error_log WHERE delivery < message.delivery) AS watermark
    FROM error_log message WHERE mtime IS NOT NULL
)
SELECT child_app, window_start, count(detail) AS cnt
FROM errors
WHERE (window_start + 300 <= watermark) IS NOT TRUE AND window_start + 300 <= final_watermark
GROUP BY ALL
