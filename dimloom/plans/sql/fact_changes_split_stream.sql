-- uses: ruled_messages
SELECT seq, source_table, op, commit_s, map_keys(data) AS field_names, map_values(data) AS field_values
FROM ruled_messages WHERE outcome = 'unrouted' AND source_table <> ''
