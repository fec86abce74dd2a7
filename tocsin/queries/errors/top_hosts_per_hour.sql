SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY errors DESC, ip))::INTEGER AS place,
       ip, errors
FROM (SELECT floor(mtime / 3600)::BIGINT * 3600 AS hour_start, ip, count(*) AS errors
      FROM error_history WHERE ip IS NOT NULL AND mtime IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3
