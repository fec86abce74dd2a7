SELECT time_zone, day::VARCHAR AS mdate,
       epoch(timezone(time_zone, day::TIMESTAMP))::BIGINT AS day_start,
       (epoch(timezone(time_zone, (day + 1)::TIMESTAMP)) - day_start)::INTEGER AS day_seconds,
       errors
FROM (SELECT time_zone, timezone(time_zone, to_timestamp(mtime))::DATE AS day, count(*) AS errors
      FROM error_history,
           unnest(['Asia/Shanghai', 'Asia/Kolkata',
                   'Europe/Berlin', 'America/New_York']) z(time_zone)
      WHERE mtime IS NOT NULL GROUP BY ALL)
