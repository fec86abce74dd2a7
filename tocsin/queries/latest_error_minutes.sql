-- Each error source's latest minute in the topic.
SELECT related_app_id, child_app, summary, level, ip,
       count(detail)::VARCHAR AS cnt,
       timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate,
       start::INTEGER AS mtime
FROM (SELECT *, floor(mtime / 60)::BIGINT * 60 AS start FROM error_log)
WHERE related_app_id IS NOT NULL AND child_app IS NOT NULL AND summary IS NOT NULL
  AND level IS NOT NULL AND ip IS NOT NULL AND start IS NOT NULL
GROUP BY related_app_id, child_app, summary, level, ip, start
QUALIFY start = max(start) OVER (PARTITION BY related_app_id, child_app, summary, level, ip)
