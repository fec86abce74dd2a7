SELECT (3 - grouping(related_app_id) - grouping(child_app) - grouping(level))::INTEGER AS depth,
       related_app_id, child_app, level, count(*) AS errors, count(detail) AS with_detail
FROM error_history
GROUP BY ROLLUP (related_app_id, child_app, level)
