SELECT DISTINCT b.msg_id AS ban_msg_id, c.msg_id AS creation_msg_id, b.role_id,
       b.mtime::BIGINT - c.mtime AS age_seconds, b.ip = c.ip AS same_ip
FROM ban_history b LEFT JOIN role_creations c ON b.role_id = c.role_id
