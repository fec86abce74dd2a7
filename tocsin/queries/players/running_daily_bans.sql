WITH bans AS (
    SELECT mtime, role_id,
           floor((mtime::BIGINT + 28800) / 86400)::BIGINT * 86400 - 28800 AS midnight
    FROM ban_history WHERE mtime IS NOT NULL
),
windows AS (
    SELECT DISTINCT midnight, midnight + since AS window_start
    FROM bans, range(0, 86400, 1800) s(since)
)
SELECT window_start, make_timestamp((w.midnight + 28800) * 1000000)::DATE::VARCHAR AS mdate,
       count(*) FILTER (mtime >= window_start) AS bans, count(mtime) AS bans_so_far,
       count(DISTINCT role_id) AS roles_so_far
FROM windows w LEFT JOIN bans b ON b.midnight = w.midnight AND mtime < window_start + 1800
GROUP BY window_start, w.midnight
