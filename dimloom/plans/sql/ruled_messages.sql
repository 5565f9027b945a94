-- uses: envelopes, rule_versions
-- Every distinct message beside the rule in force at its position, if any.
SELECT e.*, v.origin AS rule_origin, v.sink_table, v.family, e.data[v.sink_row_key] AS row_key,
    list_filter(map_keys(e.data), lambda name: list_contains(v.listed, name)) AS field_names,
    list_transform(field_names, lambda name: e.data[name]) AS field_values,
    CASE
        WHEN e.value IS NULL THEN 'skipped'
        WHEN NOT e.is_object THEN 'malformed'
        WHEN NOT is_valid THEN 'filtered'
        WHEN v.sink_table IS NULL THEN 'unrouted'
        WHEN coalesce(row_key, '') = '' THEN 'missing_key'
        ELSE 'applied'
    END AS outcome
FROM envelopes e
LEFT JOIN rule_versions v ON v.source_table = e.source_table
    AND (v.origin = 'snapshot' OR v.seq <= e.seq) AND (v.valid_to IS NULL OR e.seq < v.valid_to)
