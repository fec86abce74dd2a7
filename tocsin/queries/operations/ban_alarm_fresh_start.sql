SELECT count(ban_key) AS count_ban_key,
       timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate,
       start::INTEGER AS mtime
FROM (SELECT *, floor(mtime / 1800)::BIGINT * 1800 AS start,
             received_at >= TIMESTAMPTZ '2024-04-02 12:15:00+00' AS fresh_run
      FROM ban_log WHERE mtime IS NOT NULL)
WHERE delivery <= 2 OR fresh_run
GROUP BY start, fresh_run
QUALIFY fresh_run = max(fresh_run) OVER (PARTITION BY start)
