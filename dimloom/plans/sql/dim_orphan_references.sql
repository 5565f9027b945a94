-- uses: merged_rows, dim_merge_into_store
WITH links(reference_name, target, missing_key) AS (
    SELECT 'sku_brand', 'dim_brand', info['brand_id'] FROM merged_rows WHERE sink_table = 'dim_sku'
    UNION ALL SELECT 'sku_category', 'dim_category', info['category_id'] FROM merged_rows WHERE sink_table = 'dim_sku'
    UNION ALL SELECT 'category_parent', 'dim_category', info['parent_id'] FROM merged_rows
        WHERE sink_table = 'dim_category'
    UNION ALL SELECT 'sale_product', 'dim_sku', product_no FROM region_sales
    UNION ALL SELECT 'sale_user', 'dim_user', userid::TEXT FROM region_sales
)
SELECT reference_name, missing_key, count(*) AS referrers
FROM links ANTI JOIN dim_merge_into_store ON sink_table = target AND row_key = missing_key
WHERE missing_key <> '' GROUP BY ALL
