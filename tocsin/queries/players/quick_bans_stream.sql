SELECT role_id, c.msg_id AS creation_msg_id, b.msg_id AS ban_msg_id,
       b.mtime::BIGINT - c.mtime AS age_seconds, category
FROM role_creations c JOIN ban_history b USING (role_id)
WHERE age_seconds BETWEEN 0 AND 3600
