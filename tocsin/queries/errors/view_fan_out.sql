WITH placed AS (
    SELECT child_app, detail, unnest(['minute', 'hour', 'day']) AS grain,
           unnest([floor(mtime / 60)::BIGINT * 60, floor(mtime / 3600)::BIGINT * 3600,
                   epoch(timezone('Asia/Shanghai', day::TIMESTAMP))::BIGINT]) AS window_start
    FROM (SELECT *, timezone('Asia/Shanghai', to_timestamp(mtime))::DATE AS day FROM error_history)
    WHERE child_app IS NOT NULL AND mtime IS NOT NULL
)
SELECT grain, child_app, window_start, count(detail) AS cnt FROM placed GROUP BY ALL
