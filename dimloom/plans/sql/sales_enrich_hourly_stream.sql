-- uses: sales_enrich_from_store
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, region, user_level, count(*) AS row_count,
    sum(sale_amount)::DECIMAL(26, 2) AS amount
FROM sales_enrich_from_store WHERE ts IS NOT NULL GROUP BY ALL
