SELECT app_id, log_name, count(*) AS messages, count(DISTINCT child_app) AS services,
       timezone('Asia/Shanghai', to_timestamp(min(mtime)))::VARCHAR AS first_time,
       timezone('Asia/Shanghai', to_timestamp(max(mtime)))::VARCHAR AS last_time
FROM error_log
GROUP BY app_id, log_name
