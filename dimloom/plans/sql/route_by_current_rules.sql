-- uses: changes, rule_versions
SELECT c.seq, c.source_table, c.op, sink_table, family, data[sink_row_key] AS row_key,
    list_filter(map_keys(data), lambda name: list_contains(listed, name)) AS field_names,
    list_transform(field_names, lambda name: data[name]) AS field_values
FROM changes c JOIN rule_versions v ON v.source_table = c.source_table AND valid_to IS NULL
WHERE row_key <> ''
