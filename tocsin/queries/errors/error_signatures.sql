SELECT child_app, regexp_replace(summary, '[0-9]+', '#', 'g') AS signature, count(*) AS errors,
       count(DISTINCT summary) AS variants, count(DISTINCT ip) AS hosts,
       min(mtime) AS first_mtime, max(mtime) AS last_mtime,
       first(ip ORDER BY mtime, msg_id) AS first_ip,
       max(max(mtime)) OVER () - min(mtime) < 604800 AS is_new
FROM error_history
WHERE child_app IS NOT NULL AND summary IS NOT NULL AND mtime > 0
GROUP BY child_app, signature
