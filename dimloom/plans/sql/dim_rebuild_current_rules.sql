-- uses: route_by_current_rules
WITH alive AS (
    SELECT * FROM route_by_current_rules
    QUALIFY NOT bool_or(op = 'delete') OVER (PARTITION BY sink_table, row_key ORDER BY seq DESC)
)
SELECT sink_table, row_key, family, qualifier, arg_max(text, seq) AS value, max(seq) AS seq
FROM (SELECT *, unnest(field_names) AS qualifier, unnest(field_values) AS text FROM alive)
WHERE text <> '' GROUP BY ALL
