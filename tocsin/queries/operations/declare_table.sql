SELECT 'kept' AS stage, timezone('Asia/Shanghai', to_timestamp(mtime))::DATE::VARCHAR AS mdate,
       count(*) AS messages
FROM ban_log GROUP BY ALL
UNION ALL
SELECT 'redeclared', timezone('Asia/Shanghai', received_at)::DATE::VARCHAR, count(*)
FROM ban_log GROUP BY ALL
