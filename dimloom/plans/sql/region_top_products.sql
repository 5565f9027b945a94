SELECT region, (row_number() OVER (PARTITION BY region ORDER BY sum(sale_amount) DESC, product_no))::INT AS position,
    product_no, sum(sale_amount)::DECIMAL(26, 2) AS amount, count(*) AS row_count
FROM region_sales WHERE product_no <> '' AND sale_amount IS NOT NULL
GROUP BY region, product_no
QUALIFY position <= 10
