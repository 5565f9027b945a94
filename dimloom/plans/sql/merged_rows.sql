-- uses: dim_merge_into_store
-- Family info of the merged store, as one map of cells per row.
SELECT sink_table, row_key, map(list(qualifier), list(value)) AS info
FROM dim_merge_into_store WHERE family = 'info' GROUP BY ALL
