SELECT topic, msg_id, reason, payload FROM checked_messages WHERE reason IS NOT NULL
