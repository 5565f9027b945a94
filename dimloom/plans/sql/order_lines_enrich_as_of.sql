-- uses: changes, writes
WITH info AS (
    SELECT * FROM writes WHERE family = 'info'
), probes AS (
    SELECT seq, data['id'] AS line_key, data['sku_id'] AS sku_key, unnest(['name', 'price', 'brand_id']) AS wanted
    FROM changes WHERE source_table = 'order_line' AND op = 'insert'
), answers AS (
    SELECT p.*, CASE WHEN gone_at IS NULL OR gone_at > p.seq THEN value END AS held
    FROM probes p
    ASOF LEFT JOIN (FROM info WHERE sink_table = 'dim_sku')
        ON row_key = sku_key AND qualifier = wanted AND p.seq >= rank
), lines AS (
    SELECT seq, line_key, sku_key, max(held) FILTER (wanted = 'name') AS sku_name,
        max(held) FILTER (wanted = 'price') AS list_price, max(held) FILTER (wanted = 'brand_id') AS brand_key
    FROM answers GROUP BY ALL
)
SELECT l.*, CASE WHEN gone_at IS NULL OR gone_at > l.seq THEN value END AS brand_name
FROM lines l
ASOF LEFT JOIN (FROM info WHERE sink_table = 'dim_brand' AND qualifier = 'name')
    ON row_key = brand_key AND l.seq >= rank
