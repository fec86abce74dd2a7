SELECT child_app, timezone('Asia/Shanghai', to_timestamp(mtime))::DATE::VARCHAR AS mdate,
       count(*) AS errors, count(detail) AS with_detail,
       count(DISTINCT ip) AS hosts, count(DISTINCT summary) AS summaries,
       min(level) AS min_level, max(level) AS max_level,
       sum(level)::BIGINT AS level_sum, avg(level) AS mean_level
FROM error_history
WHERE mtime IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 5
