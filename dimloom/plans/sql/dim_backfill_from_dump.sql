-- uses: changes, dump_rows, rule_versions
WITH feed AS (
    SELECT (SELECT max(read_seq) FROM source_rows) AS seq, row_no, source_table, 'insert' AS op, data FROM dump_rows
    UNION ALL
    SELECT seq, 0, source_table, op, data FROM changes WHERE seq > ALL (SELECT read_seq FROM source_rows)
), alive AS (
    SELECT f.seq, row_no, sink_table, family, data[sink_row_key] AS row_key, data, list_distinct(listed) AS listed
    FROM feed f JOIN rule_versions v ON v.source_table = f.source_table AND valid_to IS NULL
    WHERE row_key <> ''
    QUALIFY NOT bool_or(f.op = 'delete') OVER (PARTITION BY sink_table, row_key ORDER BY f.seq DESC)
)
SELECT sink_table, row_key, family, qualifier, data[qualifier] AS value, seq
FROM (SELECT *, unnest(listed) AS qualifier FROM alive)
WHERE value <> ''
QUALIFY row_number() OVER (PARTITION BY sink_table, row_key, family, qualifier ORDER BY seq DESC, row_no DESC) = 1
