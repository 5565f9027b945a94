-- uses: rule_versions
SELECT sink_table, family, qualifier, action, cells_before, if(action = 'keep', cells_before, 0) AS cells_after
FROM (
    SELECT c.sink_table, c.family, qualifier, cells_before,
        CASE
            WHEN count(v.sink_table) = 0 THEN 'drop_table'
            WHEN NOT bool_or(list_contains(families, c.family)) THEN 'drop_family'
            WHEN NOT bool_or(list_contains(listed, qualifier)) THEN 'drop_column'
            ELSE 'keep'
        END AS action
    FROM (SELECT sink_table, family, qualifier, count(*) AS cells_before FROM stored_cells GROUP BY ALL) c
    LEFT JOIN rule_versions v ON v.sink_table = c.sink_table AND valid_to IS NULL
    GROUP BY c.sink_table, c.family, qualifier, cells_before
)
