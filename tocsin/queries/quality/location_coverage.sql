SELECT log,
       CASE WHEN coalesce(ip, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') THEN 'invalid'
            WHEN list_max(TRY_CAST(string_split(ip, '.') AS INTEGER[])) > 255 THEN 'invalid'
            WHEN location IS NULL THEN 'uncovered'
            ELSE 'located'
       END AS outcome,
       count(*) AS row_count, count(DISTINCT ip) AS addresses
FROM archived_records LEFT JOIN located_addresses USING (ip)
GROUP BY ALL
