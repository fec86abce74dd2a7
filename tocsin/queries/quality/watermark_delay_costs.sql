WITH records AS (
    SELECT mtime, max(mtime) OVER (ORDER BY msg_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM (SELECT DISTINCT msg_id, mtime::BIGINT AS mtime FROM error_history WHERE mtime IS NOT NULL)
),
choices AS (
    FROM unnest([60, 1800]) w(window_seconds), unnest([0, 5, 30, 300, 3600, 86400]) d(delay_seconds)
)
SELECT window_seconds, delay_seconds, count(mtime) AS late_records,
       count(DISTINCT floor(mtime / window_seconds)) AS windows_hit,
       count(mtime) / greatest((SELECT count(*) FROM records), 1) AS late_share
FROM choices
LEFT JOIN records
  ON (floor(mtime / window_seconds) + 1) * window_seconds <= high_mark - delay_seconds
GROUP BY window_seconds, delay_seconds
