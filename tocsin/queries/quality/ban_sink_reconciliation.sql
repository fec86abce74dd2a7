WITH counted AS (
    SELECT floor(mtime / 1800)::BIGINT * 1800 AS start, count(ban_key) AS recount
    FROM ban_history WHERE mtime IS NOT NULL GROUP BY start
)
SELECT coalesce(s.mtime, start) AS mtime, count_ban_key AS stored_count, recount,
       CASE WHEN s.mtime IS NULL THEN 'missing' WHEN start IS NULL THEN 'unsupported'
            WHEN recount = count_ban_key THEN 'equal' ELSE 'differs' END AS verdict,
       coalesce(recount, 0) - coalesce(count_ban_key, 0) AS difference
FROM stored_ban_alarms s FULL JOIN counted ON s.mtime = start
