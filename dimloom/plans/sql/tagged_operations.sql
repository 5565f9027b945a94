-- uses: routed
SELECT seq, sink_table, op, map(field_names, field_values)['type'] AS type_field FROM routed
