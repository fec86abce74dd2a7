SELECT log, timezone('Asia/Shanghai', to_timestamp(mtime))::DATE::VARCHAR AS mdate,
       count(*) AS row_count, count(*) FILTER (copy = 1) AS events, max(copy) AS max_copies,
       (row_count - events) / events AS inflation
FROM (SELECT *, row_number() OVER (PARTITION BY log, mtime, pid, coalesce(pid, msg_id)) AS copy
      FROM archived_records)
GROUP BY 1, 2
