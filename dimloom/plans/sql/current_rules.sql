-- uses: rule_versions
SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key, seq, origin
FROM rule_versions WHERE valid_to IS NULL
