-- uses: synced_rows
SELECT s.row_key AS sku_key, s.info['name'] AS sku_name, s.info['price'] AS price,
    s.info['brand_id'] AS brand_key, b.info['name'] AS brand_name
FROM synced_rows s
LEFT JOIN synced_rows b ON b.sink_table = 'dim_brand' AND b.row_key = s.info['brand_id']
WHERE s.sink_table = 'dim_sku'
