-- uses: rule_records
SELECT seq, op, if(op = 'd', 'before', 'after') AS image,
    source_table, sink_table, sink_family, sink_columns, sink_row_key, former_source
FROM rule_records WHERE has_image
