-- uses: ruled_messages
SELECT seq, database_name, source_table, op, sink_table, field_names, field_values
FROM ruled_messages WHERE data IS NOT NULL AND sink_table IS NOT NULL
