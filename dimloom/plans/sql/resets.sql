-- uses: checked_rules
SELECT seq, op, source_table, sink_table FROM checked_rules WHERE status = 'accepted' AND acts_as IN ('u', 'd')
