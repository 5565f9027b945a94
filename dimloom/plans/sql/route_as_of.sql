-- uses: routed
SELECT seq, source_table, op, sink_table, family, row_key, field_names, field_values FROM routed
