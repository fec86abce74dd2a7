SELECT msg_id, role_id, mtime, row_number() OVER bans AS ban_number,
       mtime::BIGINT - lag(mtime) OVER bans AS seconds_since,
       lag(category) OVER bans AS previous_category,
       lead(mtime) OVER bans - mtime::BIGINT AS seconds_until
FROM (SELECT DISTINCT * FROM ban_history
      WHERE role_id IS NOT NULL AND mtime IS NOT NULL AND coalesce(is_retran, 0) <> 1)
WINDOW bans AS (PARTITION BY role_id ORDER BY mtime, msg_id)
