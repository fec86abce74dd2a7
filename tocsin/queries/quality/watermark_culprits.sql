WITH records AS (
    SELECT *, max(mtime) OVER (ORDER BY msg_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM (SELECT DISTINCT msg_id, mtime::BIGINT AS mtime, ip FROM error_history
          WHERE mtime IS NOT NULL)
)
SELECT setter.ip, count(*) AS records_lost, max(late.watermark - late.mtime) AS max_lead_seconds,
       max(late.watermark) AS last_watermark
FROM records late JOIN records setter ON setter.mtime = late.watermark
WHERE (setter.mtime <= setter.watermark) IS NOT TRUE
  AND floor(late.mtime / 60) * 60 + 60 <= late.watermark
GROUP BY setter.ip
