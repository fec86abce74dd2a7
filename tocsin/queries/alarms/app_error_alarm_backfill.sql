SELECT * EXCLUDE (computed)
FROM (SELECT *, true AS computed FROM latest_error_minutes
      UNION ALL SELECT *, false FROM stored_error_alarms)
QUALIFY row_number() OVER (PARTITION BY related_app_id, child_app, summary, level, ip
                           ORDER BY mtime DESC NULLS LAST, computed DESC) = 1
