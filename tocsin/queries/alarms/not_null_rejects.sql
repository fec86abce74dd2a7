SELECT related_app_id, child_app, summary, level, ip,
       floor(mtime / 60)::BIGINT * 60 AS minute_start,
       concat_ws(',', IF(related_app_id IS NULL, 'related_app_id', NULL),
                 IF(child_app IS NULL, 'child_app', NULL), IF(summary IS NULL, 'summary', NULL),
                 IF(level IS NULL, 'level', NULL), IF(ip IS NULL, 'ip', NULL)) AS null_columns,
       count(detail) AS cnt
FROM error_history
WHERE mtime IS NOT NULL AND null_columns <> ''
GROUP BY ALL
