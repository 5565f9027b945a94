SELECT region, count(*) AS row_count, max(ts) AS latest_ts FROM region_sales GROUP BY region
