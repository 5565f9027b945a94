-- uses: changes
SELECT seq, source_table, op, map_keys(data) AS field_names, map_values(data) AS field_values FROM changes
