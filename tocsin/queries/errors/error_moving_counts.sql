SELECT *, (sum(errors) OVER (series RANGE 840 PRECEDING))::BIGINT AS errors_15m,
       avg(errors) OVER (series ROWS 4 PRECEDING) AS mean_last_5,
       (sum(errors) OVER series)::BIGINT AS running_total
FROM (SELECT child_app, floor(mtime / 60)::BIGINT * 60 AS minute_start, count(*) AS errors
      FROM error_history WHERE child_app IS NOT NULL AND mtime IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY child_app ORDER BY minute_start)
