-- uses: checked_rules
SELECT origin, seq, source_table, op, sink_table, status FROM checked_rules
