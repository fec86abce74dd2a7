WITH earlier AS (SELECT child_app, ip FROM error_history WHERE mtime < 1710691200),
     later AS (SELECT child_app, ip FROM error_history WHERE mtime >= 1710691200)
SELECT 'either' AS set_name, * FROM (FROM earlier UNION FROM later)
UNION ALL SELECT 'both', * FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT 'gone', * FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT 'new', * FROM (FROM later EXCEPT FROM earlier)
