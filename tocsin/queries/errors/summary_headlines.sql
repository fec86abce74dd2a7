WITH cleaned AS (
    SELECT summary, count(*) AS errors,
           trim(regexp_replace(summary, '[ \t\r\n]+', ' ', 'g'), ' ') AS clean
    FROM error_history WHERE summary IS NOT NULL GROUP BY summary
)
SELECT summary, errors, lower(regexp_extract_all(clean, '^\[([A-Za-z_]+)\]', 1)[1]) AS tag,
       regexp_extract_all(clean, '<([^>]*)>', 1)[1] AS message,
       coalesce(upper(tag), 'OTHER') || ': ' || left(coalesce(message, clean), 30) AS headline,
       length(clean)::INTEGER AS clean_length
FROM cleaned
