SELECT summary, count(*) AS errors, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM error_history
WHERE summary IS NOT NULL
GROUP BY summary
QUALIFY errors >= 0.005 * total_rows
