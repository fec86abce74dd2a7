-- The well-formed ban messages, decoded.
SELECT msg_id, received_at, delivery,
       doc ->> '$.logs.ban_key' AS ban_key,
       doc ->> '$.logs.ip' AS ip,
       TRY_CAST(doc ->> '$.logs.mtime' AS INTEGER) AS mtime
FROM checked_messages
WHERE topic = 'ban_messages' AND reason IS NULL
