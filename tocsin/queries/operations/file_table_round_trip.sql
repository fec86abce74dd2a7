SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM (SELECT timezone('Asia/Shanghai', to_timestamp(mtime))::DATE::VARCHAR AS log_date,
             count(*) AS row_count,
             count(*) FILTER (detail IS NULL) AS null_details,
             count(*) FILTER (detail = '') AS empty_details,
             sum(length(concat(summary, detail)))::BIGINT AS text_chars,
             max(pid) AS max_pid, epoch_us(max(received_at)) AS max_received_us
      FROM error_history GROUP BY log_date)
