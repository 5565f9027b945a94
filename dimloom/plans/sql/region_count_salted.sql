SELECT region, count(*) AS row_count FROM region_sales GROUP BY region
