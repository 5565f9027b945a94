-- uses: merged_rows
WITH RECURSIVE categories AS (
    SELECT row_key AS category_key, nullif(info['parent_id'], '') AS parent
    FROM merged_rows WHERE sink_table = 'dim_category'
), descent AS (
    SELECT category_key, parent IS NULL AS rooted, [category_key] AS keys
    FROM categories WHERE parent IS NULL OR parent NOT IN (SELECT category_key FROM categories)
    UNION ALL
    SELECT c.category_key, rooted, list_append(keys, c.category_key)
    FROM categories c JOIN descent d ON c.parent = d.category_key
)
SELECT category_key, CASE WHEN rooted THEN 'rooted' WHEN NOT rooted THEN 'orphan' ELSE 'cycle' END AS status,
    if(rooted, keys[1], NULL) AS root_key, if(rooted, len(keys) - 1, NULL)::INT AS depth, if(rooted, keys, NULL) AS path
FROM categories LEFT JOIN descent USING (category_key)
