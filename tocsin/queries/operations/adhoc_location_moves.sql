WITH firsts AS (
    SELECT is_ban, role_id, location
    FROM (SELECT false AS is_ban, role_id, ip, mtime, msg_id FROM role_creations
          UNION ALL
          SELECT true, role_id, ip, mtime, msg_id FROM ban_history)
    LEFT JOIN located_addresses USING (ip)
    WHERE mtime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_ban, role_id ORDER BY mtime, msg_id) = 1
)
SELECT created.location AS created_location, banned.location AS banned_location, count(*) AS roles
FROM firsts created JOIN firsts banned USING (role_id)
WHERE NOT created.is_ban AND banned.is_ban
GROUP BY ALL
