SELECT rule_id, e.related_app_id, floor(mtime / 60)::BIGINT * 60 AS minute_start, severity,
       count(*) AS errors
FROM error_history e
JOIN alarm_rules r ON (r.related_app_id IS NULL OR r.related_app_id = e.related_app_id)
                  AND (min_level IS NULL OR level >= min_level)
                  AND (max_level IS NULL OR level <= max_level)
WHERE e.related_app_id IS NOT NULL AND level IS NOT NULL AND mtime IS NOT NULL
GROUP BY rule_id, e.related_app_id, minute_start, severity, min_count
HAVING count(*) >= min_count
