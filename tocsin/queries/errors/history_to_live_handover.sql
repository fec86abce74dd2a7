SELECT child_app, floor(mtime / 3600)::BIGINT * 3600 AS hour_start, count(detail) AS cnt
FROM (SELECT child_app, mtime, detail FROM error_history
      UNION ALL SELECT child_app, mtime, detail FROM error_log)
WHERE child_app IS NOT NULL AND mtime IS NOT NULL
GROUP BY ALL
