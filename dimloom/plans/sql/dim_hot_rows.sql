-- uses: routed
SELECT sink_table, (row_number() OVER (PARTITION BY sink_table ORDER BY count(*) DESC, row_key))::INT AS position,
    row_key, count(*) AS changes, count(*) FILTER (op = 'delete') AS deletes,
    count(*) / sum(count(*)) OVER (PARTITION BY sink_table) AS share
FROM routed GROUP BY sink_table, row_key
QUALIFY position <= 10
