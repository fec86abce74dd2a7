SELECT ip, floor(mtime / 300)::BIGINT * 300 - back AS window_start,
       count(DISTINCT (upf, account_name)) AS accounts
FROM role_creations, unnest([0, 300]) steps(back)
WHERE upf IS NOT NULL AND account_name <> '' AND mtime IS NOT NULL AND ip <> ''
GROUP BY ALL
HAVING accounts >= 5
