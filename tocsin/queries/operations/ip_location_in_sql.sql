SELECT location, count(*) AS errors, count(*) FILTER (level >= 4) AS severe
FROM error_history LEFT JOIN located_addresses USING (ip)
GROUP BY location
