WITH listed AS (
    SELECT row_number() OVER () AS error, child_app,
           string_split(summary[instr(summary, '>: ') + 3:], ', ') AS pieces
    FROM error_history WHERE contains(summary, '>: ')
),
pairs AS (
    SELECT error, child_app, left(piece, instr(piece, ': ') - 1) AS attribute,
           arg_max(piece[instr(piece, ': ') + 2:], place) AS value
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM listed)
    WHERE contains(piece, ': ') GROUP BY ALL
)
SELECT child_app, attribute, sum(n)::BIGINT AS errors, count(*) AS distinct_values,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM (SELECT child_app, attribute, value, count(*) AS n FROM pairs GROUP BY ALL)
GROUP BY ALL
