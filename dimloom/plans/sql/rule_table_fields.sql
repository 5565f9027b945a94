SELECT source_table, sink_table, sink_family, sink_columns, sink_row_key FROM rule_snapshot
