SELECT msg_id, b.server_id, mtime, change_id, server_version, status
FROM (SELECT *, row_number() OVER () AS ban FROM ban_history) b
LEFT JOIN server_versions v ON v.server_id = b.server_id AND valid_from <= mtime
QUALIFY row_number() OVER (PARTITION BY ban ORDER BY valid_from DESC, change_id DESC) = 1
