-- uses: routed, resets
SELECT sink_table, row_key, list_sort(list(DISTINCT source_table)) AS source_tables, count(*) AS changes,
    count(*) FILTER (source_table <> source_before) AS handovers,
    arg_max(source_table, seq) AS last_source, arg_max(op, seq) AS last_op
FROM (
    SELECT *, lag(source_table) OVER (PARTITION BY sink_table, row_key ORDER BY seq) AS source_before
    FROM routed c WHERE NOT EXISTS (FROM resets r WHERE r.sink_table = c.sink_table AND r.seq > c.seq)
)
GROUP BY sink_table, row_key HAVING count(DISTINCT source_table) > 1
