-- uses: changes, dump_rows
WITH feed AS (
    SELECT (SELECT max(read_seq) FROM source_rows) AS seq, row_no, 'r' AS op, data, NULL AS old
    FROM dump_rows WHERE source_table = 'user'
    UNION ALL
    SELECT seq, NULL, MAP {'insert': 'c', 'bootstrap-insert': 'r', 'update': 'u', 'delete': 'd'}[op], data, old
    FROM changes WHERE source_table = 'user' AND seq > ALL (SELECT read_seq FROM source_rows)
)
SELECT seq, row_no, op, data['id'] AS row_key, map_keys(data) AS field_names,
    CASE op
        WHEN 'd' THEN map_values(data)
        WHEN 'u' THEN list_transform(map_keys(data), lambda f: if(map_contains(old, f), old[f], data[f]))
    END AS before_values,
    CASE WHEN op <> 'd' THEN map_values(data) END AS after_values
FROM feed
