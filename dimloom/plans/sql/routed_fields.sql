-- uses: routed, resets
-- Each kept field of each routed upsert, with the next delete of its row and the next reset of its table.
SELECT w.sink_table, w.row_key, w.family, unnest(w.field_names) AS qualifier, unnest(w.field_values) AS value,
    w.seq, w.arrived_at, d.seq AS next_delete, r.seq AS next_reset
FROM (SELECT * FROM routed WHERE op <> 'delete') w
ASOF LEFT JOIN (SELECT * FROM routed WHERE op = 'delete') d
    ON d.sink_table = w.sink_table AND d.row_key = w.row_key AND w.seq < d.seq
ASOF LEFT JOIN resets r ON r.sink_table = w.sink_table AND w.seq < r.seq
