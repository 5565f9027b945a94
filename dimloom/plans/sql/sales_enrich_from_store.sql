WITH stored_rows AS (
    SELECT sink_table, row_key, map(list(qualifier), list(value)) AS info
    FROM stored_cells WHERE family = 'info' GROUP BY ALL
)
SELECT s.*, p.info['name'] AS sku_name, p.info['brand_id'] AS brand_key,
    u.info['level'] AS user_level, u.info['region'] AS user_region
FROM region_sales s
LEFT JOIN stored_rows p ON p.sink_table = 'dim_sku' AND p.row_key = product_no
LEFT JOIN stored_rows u ON u.sink_table = 'dim_user' AND u.row_key = userid::TEXT
