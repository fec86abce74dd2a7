SELECT server_id, timezone('Asia/Shanghai', to_timestamp(mtime))::DATE::VARCHAR AS mdate,
       nullif(count(DISTINCT role_id) FILTER (made), 0) AS created_roles,
       nullif(count(DISTINCT role_id) FILTER (NOT made), 0) AS banned_roles,
       coalesce(created_roles, 0) - coalesce(banned_roles, 0) AS net_roles
FROM (SELECT server_id, role_id, mtime, true AS made FROM role_creations
      UNION ALL SELECT server_id, role_id, mtime, false FROM ban_history)
WHERE server_id IS NOT NULL AND role_id IS NOT NULL AND mtime IS NOT NULL
GROUP BY 1, 2
