-- uses: ruled_messages
SELECT seq, source_table,
    list_filter(map_keys(data), lambda name: NOT list_contains(field_names, name)) AS dropped_names,
    field_names, field_values
FROM ruled_messages WHERE outcome IN ('applied', 'missing_key')
