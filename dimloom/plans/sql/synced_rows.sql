-- uses: dim_sync
-- Family info of the tables synced from empty, as one map of cells per row.
SELECT sink_table, row_key, map(list(qualifier), list(value)) AS info
FROM dim_sync WHERE family = 'info' GROUP BY ALL
