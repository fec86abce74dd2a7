SELECT category, count(*) AS banned_roles
FROM (SELECT last(category ORDER BY mtime, msg_id) AS category
      FROM ban_history WHERE role_id IS NOT NULL AND category IS NOT NULL AND mtime IS NOT NULL
      GROUP BY role_id)
GROUP BY category
