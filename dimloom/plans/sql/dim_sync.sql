-- uses: routed_fields
SELECT sink_table, row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq
FROM routed_fields f WHERE f.value <> '' AND next_delete IS NULL AND next_reset IS NULL GROUP BY ALL
