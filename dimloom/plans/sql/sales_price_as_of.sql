-- uses: changes
WITH prices AS (
    SELECT data['id'] AS product, commit_s, CASE WHEN op <> 'delete' THEN data['price'] END AS list_price, seq
    FROM changes
    WHERE source_table = 'sku' AND commit_s IS NOT NULL AND product <> '' AND (op = 'delete' OR data['price'] <> '')
    QUALIFY seq = max(seq) OVER (PARTITION BY product, commit_s)
)
SELECT s.*, list_price, seq AS price_seq
FROM region_sales s ASOF LEFT JOIN prices ON product = product_no AND floor(epoch(ts))::BIGINT >= commit_s
