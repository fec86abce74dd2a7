SELECT msg_id, ip, location FROM ban_history LEFT JOIN located_addresses USING (ip)
