SELECT msg_id, child_app, summary,
       coalesce(['notice', 'ticket', 'page'][level - 2], 'review') AS priority,
       IF(ip <> '', ip, 'unknown') AS host
FROM error_history
WHERE (level IN (3, 4, 5) OR level IS NULL) AND child_app NOT IN ('helpdesk', 'avatar')
  AND regexp_matches(summary, 'timed out|was refused|^\[peer_down\]')
