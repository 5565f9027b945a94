-- uses: merged_rows
SELECT region, p.info['brand_id'] AS brand_key, b.info['name'] AS brand_name, count(*) AS row_count,
    sum(sale_amount)::DECIMAL(26, 2) AS amount
FROM region_sales
LEFT JOIN merged_rows p ON p.sink_table = 'dim_sku' AND p.row_key = product_no
LEFT JOIN merged_rows b ON b.sink_table = 'dim_brand' AND b.row_key = p.info['brand_id']
GROUP BY ALL
