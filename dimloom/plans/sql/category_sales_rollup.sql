-- uses: category_paths, merged_rows
WITH below AS (
    SELECT unnest(path) AS ancestor, category_key AS member FROM category_paths
), sold AS (
    SELECT info['category_id'] AS category, sale_amount
    FROM region_sales JOIN merged_rows ON sink_table = 'dim_sku' AND row_key = product_no
)
SELECT ancestor AS category_key, count(DISTINCT member) - 1 AS descendants,
    count(*) FILTER (category = ancestor) AS own_rows, count(category) AS total_rows,
    coalesce(sum(sale_amount), 0)::DECIMAL(26, 2) AS total_amount
FROM below LEFT JOIN sold ON category = member GROUP BY ancestor
