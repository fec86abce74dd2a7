WITH RECURSIVE merges AS (
    SELECT server_id AS merged, last(merged_into ORDER BY valid_from, change_id) AS taker
    FROM server_versions GROUP BY server_id HAVING taker IS NOT NULL
),
servers AS (
    SELECT server_id FROM server_versions
    UNION SELECT server_id FROM ban_history WHERE server_id IS NOT NULL
),
walks(server_id, path) AS (
    SELECT server_id, [server_id] FROM servers
    UNION ALL
    SELECT server_id, list_append(path, taker)
    FROM walks JOIN merges ON merged = path[-1] WHERE NOT list_contains(path, taker)
),
homes AS (
    SELECT server_id, path[-1] AS home_server_id, (len(path) - 1)::INTEGER AS hops,
           (SELECT count(*) FROM ban_history b WHERE b.server_id = servers.server_id) AS bans
    FROM servers
    LEFT JOIN (FROM walks WHERE path[-1] NOT IN (SELECT merged FROM merges)) USING (server_id)
)
SELECT *, IF(hops IS NULL, NULL, sum(bans) OVER (PARTITION BY home_server_id))::BIGINT AS home_bans
FROM homes
