-- uses: changes, json_members
SELECT seq, field, source_table, op, json_kind, m.value
FROM changes JOIN json_members m ON part = 'data' AND id = seq
