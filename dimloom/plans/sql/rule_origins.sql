-- uses: routed
SELECT seq, source_table, sink_table, rule_origin FROM routed
