SELECT child_app, floor(mtime / 60)::BIGINT * 60 - back AS window_start,
       floor(mtime / 60)::BIGINT * 60 - back + 300 AS window_end,
       count(*) AS errors, max(level) AS max_level
FROM error_history, range(0, 300, 60) steps(back)
WHERE child_app IS NOT NULL AND mtime IS NOT NULL
GROUP BY ALL
