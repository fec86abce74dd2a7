-- What the rows of all three archives have in common.
SELECT 'error_history' AS log, msg_id, pid, mtime, ip FROM error_history
UNION ALL SELECT 'ban_history', msg_id, pid, mtime, ip FROM ban_history
UNION ALL SELECT 'role_creations', msg_id, pid, mtime, ip FROM role_creations
