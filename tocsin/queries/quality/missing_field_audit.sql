WITH fields AS (
    SELECT 'ban_messages' AS topic,
           unnest(['headers.app_id', 'headers.log_name', 'logs.mtime',
                   'logs.ban_key']) AS field_path
    UNION ALL
    SELECT 'error_messages',
           unnest(['headers.app_id', 'headers.log_name', 'logs.mtime', 'logs.related_app_id',
                   'logs.child_app', 'logs.summary', 'logs.level', 'logs.ip', 'logs.detail'])
),
found AS (
    SELECT topic, field_path, msg_id, json_type(doc, '$.' || field_path) AS kind
    FROM fields LEFT JOIN (FROM checked_messages WHERE reason IS NULL) USING (topic)
)
SELECT topic, field_path, count(msg_id) FILTER (kind IS NULL) AS absent_count,
       count(msg_id) FILTER (kind = 'NULL') AS null_count,
       count(msg_id) FILTER (kind <> 'NULL') AS filled_count
FROM found
GROUP BY ALL
