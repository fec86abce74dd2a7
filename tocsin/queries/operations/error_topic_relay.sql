SELECT IF(level >= 4, 'urgent', 'routine') AS topic, msg_id AS source_id, msg_key,
       to_json({
           headers: {source_id: msg_id},
           logs: struct_pack(related_app_id, child_app, summary, level, ip, detail, mtime)
       })::VARCHAR AS payload,
       related_app_id, child_app, summary, level, ip, detail, mtime
FROM error_log JOIN (SELECT msg_id, msg_key FROM error_messages) USING (msg_id)
