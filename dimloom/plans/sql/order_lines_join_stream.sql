-- uses: changes
WITH inserts AS (
    SELECT source_table, data FROM changes
    WHERE op = 'insert' AND source_table IN ('order', 'order_line') AND data['id'] <> ''
    QUALIFY seq = min(seq) OVER (PARTITION BY source_table, data['id'])
)
SELECT l.data['id'] AS line_key, l.data['order_id'] AS order_key, l.data['sku_id'] AS sku_key,
    h.data IS NOT NULL AS has_header, h.data['user_id'] AS user_key, h.data['store_id'] AS store_key
FROM inserts l LEFT JOIN inserts h ON h.source_table = 'order' AND h.data['id'] = l.data['order_id']
WHERE l.source_table = 'order_line'
