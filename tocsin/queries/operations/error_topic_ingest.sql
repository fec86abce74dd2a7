SELECT * EXCLUDE (received_at, delivery),
       timezone('Asia/Shanghai', to_timestamp(mtime))::DATE::VARCHAR AS log_date
FROM error_log
