SELECT unnest(['batch', 'stream']) AS run_mode, *
FROM (SELECT floor(mtime / 3600)::BIGINT * 3600 AS hour_start, child_app AS service,
             count(*)::VARCHAR AS errors
      FROM error_log WHERE level >= 3 AND child_app IS NOT NULL AND mtime IS NOT NULL
      GROUP BY ALL)
