-- uses: dim_merge_into_store
SELECT sink_table, row_key,
    CASE WHEN count(b.value) = 0 THEN 'inserted' WHEN count(a.value) = 0 THEN 'deleted' ELSE 'updated' END AS change,
    (count(*) FILTER (b.value IS NULL))::INT AS cells_added,
    (count(*) FILTER (a.value IS NULL))::INT AS cells_removed,
    (count(*) FILTER (a.value <> b.value))::INT AS cells_changed
FROM stored_cells b FULL JOIN dim_merge_into_store a USING (sink_table, row_key, family, qualifier)
GROUP BY sink_table, row_key
HAVING cells_added + cells_removed + cells_changed > 0
