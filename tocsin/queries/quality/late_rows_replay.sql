SELECT *, watermark - window_end AS late_seconds
FROM (SELECT msg_id, mtime, floor(mtime / 60)::BIGINT * 60 + 60 AS window_end,
             max(mtime::BIGINT) OVER (ORDER BY msg_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
      FROM (SELECT DISTINCT msg_id, mtime FROM error_history WHERE mtime IS NOT NULL))
WHERE window_end <= watermark
