-- uses: checked_rules
SELECT seq, op, source_table, sink_table, sink_family, sink_columns, sink_row_key, status
FROM checked_rules WHERE origin = 'snapshot'
