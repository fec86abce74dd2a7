WITH members AS (
    SELECT topic, msg_id, doc, unnest(json_keys(doc, '$.logs')) AS field_name
    FROM checked_messages WHERE json_type(doc, '$.logs') = 'OBJECT'
)
SELECT topic, field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                 WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(kind)
       END AS json_type,
       count(*) AS messages, min(msg_id) AS first_msg_id,
       IF(topic = 'ban_messages', field_name IN ('ban_key', 'mtime'),
          field_name IN ('related_app_id', 'child_app', 'summary', 'level', 'ip', 'detail', 'mtime')
       ) AS declared
FROM (SELECT *, json_type(doc, '/logs/' || field_name) AS kind FROM members)
GROUP BY ALL
