-- uses: routed, routed_fields, resets
-- Every cell ever written or stored, and where its row's life ended. Stored cells have no seq and rank first.
SELECT *, least(next_delete, next_reset) AS gone_at, coalesce(seq, -9223372036854775807) AS rank FROM (
    SELECT * EXCLUDE (arrived_at) FROM routed_fields WHERE value <> ''
    UNION ALL
    SELECT sink_table, row_key, family, qualifier, value, NULL,
        (SELECT min(seq) FROM routed d WHERE op = 'delete' AND d.sink_table = s.sink_table AND d.row_key = s.row_key),
        (SELECT min(seq) FROM resets r WHERE r.sink_table = s.sink_table)
    FROM stored_cells s
)
