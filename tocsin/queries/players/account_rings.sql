WITH RECURSIVE creations AS (
    SELECT *, min(msg_id) OVER (PARTITION BY upf, account_name) AS account
    FROM role_creations WHERE upf IS NOT NULL AND account_name <> ''
),
uses AS (SELECT DISTINCT account, device_id FROM creations WHERE trim(device_id, '0-') <> ''),
links AS (SELECT DISTINCT a.account AS a, b.account AS b FROM uses a JOIN uses b USING (device_id)),
reached(origin, account) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a AND max(b) > a
    UNION
    SELECT origin, b FROM reached JOIN links ON account = a
),
members AS (
    SELECT upf, account_name, min(origin) AS ring_id,
           EXISTS (FROM ban_history b
                   WHERE b.upf = c.upf AND b.account_name = c.account_name) AS banned
    FROM creations c JOIN reached USING (account) GROUP BY upf, account_name
)
SELECT upf, account_name, ring_id, count(*) OVER ring AS ring_accounts, banned,
       count(*) FILTER (banned) OVER ring AS ring_banned
FROM members
WINDOW ring AS (PARTITION BY ring_id)
