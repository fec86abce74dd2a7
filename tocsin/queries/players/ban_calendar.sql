SELECT day::VARCHAR AS mdate, shift,
       week(day)::INTEGER AS iso_week, isodow(day)::INTEGER AS weekday,
       (day + INTERVAL 1 MONTH)::DATE::VARCHAR AS review_date,
       count(*) AS bans, count(*) // 8 AS bans_per_hour,
       floor(1000 * count(*) FILTER (auto = 1) / count(*) + 0.5)::INTEGER AS auto_permille
FROM (SELECT auto, timezone('Asia/Shanghai', to_timestamp(mtime)) AS clock,
             clock::DATE AS day, (hour(clock) // 8)::INTEGER AS shift
      FROM ban_history WHERE mtime IS NOT NULL)
GROUP BY day, shift
