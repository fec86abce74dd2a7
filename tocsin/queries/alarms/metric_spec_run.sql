WITH metrics AS (
    SELECT spec_id, app_ids, log_name, unnest(executors) AS e,
           generate_subscripts(executors, 1) AS place
    FROM metric_specs WHERE enabled
),
taken AS (
    SELECT spec_id, place, e.id AS metric_id,
           e.cycle_type.n::BIGINT * IF(e.cycle_type.unit = 'hour', 3600, 60) AS size,
           floor(TRY_CAST(doc ->> '$.logs.mtime' AS INTEGER) / size)::BIGINT * size AS start,
           [json_extract_string(doc, '/logs/' || name) FOR name IN e.group_field] AS keys,
           json_extract_string(doc, '/logs/' || e.calculate_field) AS counted
    FROM metrics
    JOIN checked_messages ON log_name = (doc ->> '$.headers.log_name')
    WHERE e.type = 'count' AND e.cycle_type.unit IN ('minute', 'hour') AND e.cycle_type.n > 0
      AND e.id IS NOT NULL AND e.group_field IS NOT NULL AND e.calculate_field IS NOT NULL
      AND reason IS NULL AND list_contains(app_ids, TRY_CAST(doc ->> '$.headers.app_id' AS INTEGER))
)
SELECT spec_id, metric_id, coalesce(array_to_string(keys, '|'), '') AS group_key,
       timezone('Asia/Shanghai', to_timestamp(start))::DATE::VARCHAR AS mdate, start AS mtime,
       count(counted) AS cnt
FROM taken
WHERE start IS NOT NULL AND list_count(keys) = len(keys)
GROUP BY spec_id, place, metric_id, keys, start
