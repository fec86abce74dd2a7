SELECT DISTINCT upf, account_name, role_id
FROM role_creations c
WHERE account_name <> '' AND role_id IS NOT NULL
  AND EXISTS (FROM ban_history b WHERE b.upf = c.upf AND b.account_name = c.account_name)
  AND NOT EXISTS (FROM ban_history b WHERE b.role_id = c.role_id)
