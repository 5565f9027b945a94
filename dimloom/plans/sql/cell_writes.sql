-- uses: routed_fields
SELECT sink_table, row_key, family, qualifier, value, seq FROM routed_fields WHERE value <> ''
