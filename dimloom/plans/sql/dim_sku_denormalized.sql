-- uses: merged_rows
SELECT s.row_key AS sku_key, s.info['name'] AS sku_name, s.info['brand_id'] AS brand_key, b.info['name'] AS brand_name,
    s.info['category_id'] AS category_key, c.info['name'] AS category_name,
    c.info['parent_id'] AS parent_key, p.info['name'] AS parent_name
FROM merged_rows s
LEFT JOIN merged_rows b ON b.sink_table = 'dim_brand' AND b.row_key = s.info['brand_id']
LEFT JOIN merged_rows c ON c.sink_table = 'dim_category' AND c.row_key = s.info['category_id']
LEFT JOIN merged_rows p ON p.sink_table = 'dim_category' AND p.row_key = c.info['parent_id']
WHERE s.sink_table = 'dim_sku'
