WITH traces AS (
    SELECT row_number() OVER () AS trace,
           [trim(line, E' \t\r') FOR line IN string_split(detail, E'\n')] AS lines,
           [line[4:] FOR line IN lines IF starts_with(line, 'at ')] AS frames
    FROM error_history
)
SELECT frame, count(*) AS occurrences, count(DISTINCT trace) AS traces,
       count(*) FILTER (depth = 1) AS on_top, max(depth)::INTEGER AS max_depth
FROM (SELECT trace, unnest(frames) AS frame, generate_subscripts(frames, 1) AS depth FROM traces)
GROUP BY frame
