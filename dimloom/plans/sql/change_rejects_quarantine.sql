-- uses: ruled_messages
SELECT seq, outcome AS reason, source_table, sink_table, message_text, octet_length(value) AS byte_count
FROM ruled_messages WHERE outcome IN ('malformed', 'missing_key')
