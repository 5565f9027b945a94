-- uses: stored_listing, store_delete_by_key, store_prune_to_rules
WITH targets AS (
    SELECT 'shop_dim' AS name_space, sink_table AS table_name, flatten(list(families)) AS wanted
    FROM rule_versions WHERE valid_to IS NULL GROUP BY ALL
), undeleted AS (
    SELECT 'shop_dim' AS name_space, sink_table AS table_name, count(*) AS remaining,
        count(*) FILTER (action = 'keep') AS kept
    FROM store_delete_by_key JOIN store_prune_to_rules USING (sink_table, family, qualifier) GROUP BY ALL
), tables AS (
    SELECT *, name_space = 'shop_dim' AND wanted IS NULL AS dropped, cell_count IS NULL AS created
    FROM stored_listing LEFT JOIN undeleted USING (name_space, table_name)
    FULL JOIN targets USING (name_space, table_name)
)
SELECT name_space, table_name, CASE WHEN dropped THEN 'dropped' WHEN created THEN 'created' ELSE 'kept' END AS action,
    CASE WHEN NOT dropped THEN list_sort(list_distinct(coalesce(families, wanted))) END AS families,
    coalesce(cell_count, 0) AS cells_before,
    if(dropped, 0, cells_before - coalesce(remaining, 0)) AS cells_deleted,
    if(dropped, 0, coalesce(remaining - kept, 0)) AS cells_pruned,
    if(dropped, 0, coalesce(kept, 0)) AS cells_after
FROM tables
