WITH starts AS (
    FROM role_creations WHERE upf IS NOT NULL AND account_name <> '' AND mtime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upf, account_name ORDER BY mtime, msg_id) = 1
),
aged AS (
    SELECT *, (SELECT min(b.mtime::BIGINT) FROM ban_history b
               WHERE b.upf = s.upf AND b.account_name = s.account_name AND b.mtime >= s.mtime
              ) - mtime AS age
    FROM starts s
)
SELECT upf, platform, timezone('Asia/Shanghai', to_timestamp(mtime))::DATE::VARCHAR AS mdate,
       count(*) AS new_accounts, count(*) FILTER (age < 86400) AS banned_1d,
       count(*) FILTER (age < 604800) AS banned_7d, banned_7d / new_accounts AS ban_rate
FROM aged
GROUP BY 1, 2, 3
