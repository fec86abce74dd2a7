SELECT (row_number() OVER (ORDER BY count(*) DESC, child_app, ip, summary))::INTEGER AS place,
       child_app, ip, summary, count(*) AS errors
FROM error_history
WHERE child_app IS NOT NULL AND ip IS NOT NULL AND summary IS NOT NULL
GROUP BY child_app, ip, summary
QUALIFY place BETWEEN 51 AND 100
