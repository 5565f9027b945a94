-- uses: writes, resets, dim_merge_into_store
SELECT r.seq, r.op, r.source_table, r.sink_table,
    count(DISTINCT w.row_key) AS rows_lost,
    count(DISTINCT (w.row_key, w.family, w.qualifier)) FILTER (w.row_key IS NOT NULL) AS cells_lost,
    count(DISTINCT w.row_key) FILTER (f.row_key IS NULL) AS rows_still_missing
FROM resets r
LEFT JOIN writes w ON w.next_reset = r.seq AND w.gone_at = r.seq
LEFT JOIN (SELECT DISTINCT sink_table, row_key FROM dim_merge_into_store) f
    ON f.sink_table = w.sink_table AND f.row_key = w.row_key
GROUP BY ALL
