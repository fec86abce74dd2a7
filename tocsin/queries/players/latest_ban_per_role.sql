SELECT DISTINCT ON (role_id) role_id, msg_id, ban_key, category, server_id, mtime
FROM ban_history
WHERE role_id IS NOT NULL AND mtime IS NOT NULL
ORDER BY mtime DESC, msg_id DESC
