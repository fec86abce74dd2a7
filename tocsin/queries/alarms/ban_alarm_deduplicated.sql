SELECT start AS mtime, timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate,
       count(*) AS ban_events, count(ban_key) AS count_ban_key
FROM (SELECT DISTINCT pid, IF(pid IS NULL, msg_id, NULL), mtime, ban_key,
                      floor(mtime / 1800)::BIGINT * 1800 AS start
      FROM ban_history WHERE mtime IS NOT NULL)
GROUP BY start
