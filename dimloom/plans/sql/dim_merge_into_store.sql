-- uses: writes
SELECT sink_table, row_key, family, qualifier, arg_max(value, rank) AS value, max(seq) AS seq
FROM writes WHERE gone_at IS NULL GROUP BY ALL
