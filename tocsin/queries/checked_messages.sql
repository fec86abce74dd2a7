-- The messages of both topics. `doc` is the payload if it is a JSON object, and `reason` says
-- why a message is malformed.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) AND ltrim(payload, E' \t\r\n') LIKE '{%'
                   THEN payload END::JSON AS doc
    FROM (SELECT 'error_messages' AS topic, * FROM error_messages
          UNION ALL SELECT 'ban_messages', * FROM ban_messages)
),
integers AS (
    SELECT topic, msg_id, doc ->> path AS digits
    FROM parsed, (VALUES ('$.headers.app_id', true), ('$.logs.mtime', true),
                         ('$.logs.related_app_id', false), ('$.logs.level', false)) f(path, in_both)
    WHERE in_both OR topic = 'error_messages'
),
mistyped AS (
    SELECT DISTINCT topic, msg_id FROM integers
    WHERE NOT regexp_full_match(digits, '-?[0-9]+')
       OR digits IS NOT NULL AND TRY_CAST(digits AS INTEGER) IS NULL
)
SELECT parsed.*,
       CASE WHEN coalesce(trim(payload, E' \t\r\n'), '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN json_type(doc, '$.headers') NOT IN ('OBJECT', 'NULL')
              OR json_type(doc, '$.logs') NOT IN ('OBJECT', 'NULL') THEN 'bad_envelope'
            WHEN mistyped.msg_id IS NOT NULL THEN 'bad_integer'
       END AS reason,
       1 + (received_at >= TIMESTAMPTZ '2024-04-01 12:10:30+00')::INTEGER
         + (received_at >= TIMESTAMPTZ '2024-04-02 12:10:30+00')::INTEGER
         + (received_at >= TIMESTAMPTZ '2024-04-03 12:10:30+00')::INTEGER AS delivery
FROM parsed LEFT JOIN mistyped ON parsed.topic = mistyped.topic AND parsed.msg_id = mistyped.msg_id
