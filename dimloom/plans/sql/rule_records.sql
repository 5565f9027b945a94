-- Each distinct non-null rule message, with the fields of its image under plain lower-case names.
WITH parsed AS (
    SELECT DISTINCT seq, CASE WHEN json_valid(value) THEN value::JSON END AS body
    FROM rule_messages WHERE value IS NOT NULL
), imaged AS (
    SELECT *, body ->> '$.op' AS op, if(op = 'd', body -> '$.before', body -> '$.after') AS image FROM parsed
), fields AS (
    SELECT seq, side, lower(replace(entry.key, '_', '')) AS name, entry.value ->> '$' AS text FROM (
        SELECT seq, 'image' AS side, unnest(map_entries(try_cast(image AS MAP(VARCHAR, JSON)))) AS entry FROM imaged
        UNION ALL
        SELECT seq, 'before', unnest(map_entries(try_cast(body -> '$.before' AS MAP(VARCHAR, JSON)))) FROM imaged
    )
)
SELECT seq, op, body ->> '$.source.db' AS config_db, body ->> '$.source.table' AS config_table,
    json_type(body) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
    json_type(image) IS NOT DISTINCT FROM 'OBJECT' AS has_image,
    max(text) FILTER (side = 'image' AND name = 'sourcetable') AS source_table,
    max(text) FILTER (side = 'image' AND name = 'sinktable') AS sink_table,
    max(text) FILTER (side = 'image' AND name = 'sinkfamily') AS sink_family,
    max(text) FILTER (side = 'image' AND name = 'sinkcolumns') AS sink_columns,
    max(text) FILTER (side = 'image' AND name = 'sinkrowkey') AS sink_row_key,
    max(text) FILTER (side = 'before' AND name = 'sourcetable') AS former_source
FROM imaged LEFT JOIN fields USING (seq)
GROUP BY ALL
