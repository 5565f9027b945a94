SELECT ['region_day', 'region', NULL, 'total'][grouping(region, sale_day) + 1] AS level, region, sale_day,
    count(*) AS row_count, sum(sale_amount)::DECIMAL(26, 2) AS amount,
    count(DISTINCT order_no) AS order_count, count(DISTINCT userid) AS buyer_count
FROM (SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS sale_day FROM region_sales)
GROUP BY ROLLUP (region, sale_day)
HAVING count(*) > 0
