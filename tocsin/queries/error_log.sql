-- The well-formed error messages, decoded.
SELECT msg_id, received_at, delivery,
       TRY_CAST(doc ->> '$.headers.app_id' AS INTEGER) AS app_id,
       doc ->> '$.headers.log_name' AS log_name,
       TRY_CAST(doc ->> '$.logs.related_app_id' AS INTEGER) AS related_app_id,
       doc ->> '$.logs.child_app' AS child_app,
       doc ->> '$.logs.summary' AS summary,
       TRY_CAST(doc ->> '$.logs.level' AS INTEGER) AS level,
       doc ->> '$.logs.ip' AS ip,
       doc ->> '$.logs.detail' AS detail,
       TRY_CAST(doc ->> '$.logs.mtime' AS INTEGER) AS mtime
FROM checked_messages
WHERE topic = 'error_messages' AND reason IS NULL
