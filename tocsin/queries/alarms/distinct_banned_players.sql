SELECT start AS mtime, timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate,
       count(DISTINCT role_id) AS banned_roles,
       count(DISTINCT upf || ':' || nullif(account_name, '')) AS banned_accounts
FROM (SELECT *, floor(mtime / 1800)::BIGINT * 1800 AS start
      FROM ban_history WHERE mtime IS NOT NULL)
GROUP BY start
