-- uses: dim_sync, routed, resets
WITH kept AS (
    SELECT seq, count(*)::INT AS live_cells FROM dim_sync GROUP BY seq
    UNION ALL
    SELECT max(seq), 0 FROM routed d
    WHERE op = 'delete' AND NOT EXISTS (FROM resets r WHERE r.sink_table = d.sink_table AND r.seq > d.seq)
    GROUP BY sink_table, row_key
)
SELECT seq, sink_table, row_key, op, live_cells FROM kept JOIN routed USING (seq)
