-- uses: rule_versions, ruled_messages
SELECT v.source_table, v.origin, v.seq, v.op, v.sink_table, v.sink_family, v.sink_columns, v.sink_row_key,
    count(m.seq) AS changes, count(*) FILTER (outcome = 'missing_key') AS keyless
FROM rule_versions v
LEFT JOIN ruled_messages m ON m.is_valid AND m.source_table = v.source_table
    AND (v.origin = 'snapshot' OR v.seq <= m.seq) AND (v.valid_to IS NULL OR m.seq < v.valid_to)
GROUP BY ALL
