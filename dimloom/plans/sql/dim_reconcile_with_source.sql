-- uses: writes, dump_rows, rule_versions
WITH dumped AS (
    SELECT max(read_seq) FROM source_rows
), in_force AS (
    SELECT * FROM rule_versions
    WHERE (origin = 'snapshot' OR seq <= (FROM dumped)) AND (valid_to IS NULL OR valid_to > (FROM dumped))
), expected AS (
    SELECT sink_table, row_key, family, qualifier, arg_max(data[qualifier], row_no) AS source_value
    FROM (
        SELECT *, data[sink_row_key] AS row_key, unnest(listed) AS qualifier
        FROM dump_rows JOIN in_force USING (source_table)
    )
    WHERE row_key <> '' AND data[qualifier] <> '' GROUP BY ALL
), held AS (
    SELECT sink_table, row_key, family, qualifier, arg_max(value, rank) AS store_value
    FROM writes
    WHERE rank <= (FROM dumped) AND (gone_at IS NULL OR gone_at > (FROM dumped))
        AND sink_table IN (SELECT sink_table FROM in_force)
    GROUP BY ALL
)
SELECT sink_table, row_key, family, qualifier,
    CASE WHEN store_value IS NULL THEN 'missing' WHEN source_value IS NULL THEN 'extra' ELSE 'different' END AS issue,
    source_value, store_value
FROM expected FULL JOIN held USING (sink_table, row_key, family, qualifier)
WHERE source_value IS DISTINCT FROM store_value
