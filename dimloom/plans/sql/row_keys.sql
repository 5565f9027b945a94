-- uses: ruled_messages
SELECT seq, sink_table, row_key FROM ruled_messages WHERE outcome IN ('applied', 'missing_key')
