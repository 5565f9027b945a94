-- uses: routed
SELECT sink_table, row_key, family, qualifier, value, written_at
FROM stored_cells ANTI JOIN (SELECT sink_table, row_key FROM routed WHERE op = 'delete') USING (sink_table, row_key)
