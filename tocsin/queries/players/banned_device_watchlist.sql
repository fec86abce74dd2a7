WITH deliveries(delivery, cut) AS (
    VALUES (1, TIMESTAMPTZ '2024-03-13 12:00:00Z'), (2, TIMESTAMPTZ '2024-03-22 12:00:00Z'),
           (3, TIMESTAMPTZ 'infinity')
), bans AS (
    SELECT DISTINCT delivery, role_id, device_id
    FROM ban_history JOIN deliveries ON received_at < cut WHERE role_id IS NOT NULL
), creations AS (
    SELECT DISTINCT delivery, role_id, device_id
    FROM role_creations JOIN deliveries ON received_at < cut
    WHERE role_id IS NOT NULL AND regexp_matches(device_id, '[^0-]')
)
SELECT delivery, role_id, device_id, banned_roles
FROM creations
JOIN (SELECT delivery, device_id, count(*) AS banned_roles FROM bans GROUP BY ALL)
    USING (delivery, device_id)
ANTI JOIN bans USING (delivery, role_id)
