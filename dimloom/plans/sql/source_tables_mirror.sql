-- uses: changes
WITH keyed AS (
    SELECT seq, source_table, op, data, if(source_table IN ('coupon', 'dict'), 'code', 'id') AS key_field,
        data[key_field] AS row_key, old[key_field] AS old_key
    FROM changes WHERE source_table IS NOT NULL AND row_key <> ''
), removals AS (
    SELECT source_table, row_key, max(seq) AS removed_at FROM (
        SELECT source_table, row_key, seq FROM keyed WHERE op <> 'update'
        UNION ALL
        SELECT source_table, old_key, seq FROM keyed WHERE op = 'update' AND old_key <> row_key
    ) GROUP BY ALL
), fields AS (
    SELECT source_table, row_key, seq, unnest(map_keys(data)) AS field, unnest(map_values(data)) AS value
    FROM keyed LEFT JOIN removals USING (source_table, row_key)
    WHERE op <> 'delete' AND (removed_at IS NULL OR seq >= removed_at)
)
SELECT source_table, row_key, list(field ORDER BY field) AS field_names, list(value ORDER BY field) AS field_values,
    max(seq) AS seq
FROM (SELECT * FROM fields QUALIFY seq = max(seq) OVER (PARTITION BY source_table, row_key, field))
GROUP BY source_table, row_key
