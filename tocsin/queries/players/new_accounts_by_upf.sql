SELECT DISTINCT ON (upf, account_name) upf, account_name, role_id, server_id, via,
       timezone('Asia/Shanghai', to_timestamp(mtime))::DATE::VARCHAR AS mdate, mtime
FROM role_creations
WHERE upf IS NOT NULL AND account_name <> '' AND mtime IS NOT NULL
ORDER BY mtime, msg_id
