-- uses: routed_fields, resets
SELECT sink_table, row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq
FROM routed_fields f
WHERE f.value <> '' AND next_delete IS NULL
    AND NOT EXISTS (FROM resets r WHERE r.op = 'd' AND r.sink_table = f.sink_table AND r.seq > f.seq)
GROUP BY ALL
