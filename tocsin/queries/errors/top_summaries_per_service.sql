SELECT child_app, summary, count(*) AS errors,
       (rank() OVER (PARTITION BY child_app ORDER BY errors DESC))::INTEGER AS tie_rank,
       (dense_rank() OVER (PARTITION BY child_app ORDER BY errors DESC))::INTEGER AS count_rank,
       (row_number() OVER (PARTITION BY child_app ORDER BY errors DESC, summary))::INTEGER AS place
FROM error_history
WHERE child_app IS NOT NULL AND summary IS NOT NULL
GROUP BY child_app, summary
QUALIFY tie_rank <= 5
