WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(mdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND mdate BETWEEN '1970' AND '2038' THEN TRY_CAST(mdate AS DATE) END AS claimed
    FROM error_history
)
SELECT mdate, epoch(timezone('Asia/Shanghai', claimed::TIMESTAMP))::BIGINT AS day_start,
       count(*) AS row_count,
       count(*) FILTER (claimed = timezone('Asia/Shanghai', to_timestamp(mtime))::DATE) AS agreeing,
       timezone('Asia/Shanghai', to_timestamp(min(mtime)))::VARCHAR AS first_time,
       timezone('Asia/Shanghai', to_timestamp(max(mtime)))::VARCHAR AS last_time
FROM dated
GROUP BY mdate, claimed
