-- uses: rule_versions, changes
SELECT v.source_table, origin, v.seq, v.op, sink_table, sink_family, sink_columns, sink_row_key,
    count(c.seq) AS changes, count(c.seq) FILTER (coalesce(data[sink_row_key], '') = '') AS keyless
FROM rule_versions v LEFT JOIN changes c ON c.source_table = v.source_table
WHERE valid_to IS NULL
GROUP BY ALL
