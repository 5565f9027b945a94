-- uses: stored_listing, rule_versions, resets
WITH untouched AS (
    SELECT * FROM stored_listing WHERE name_space <> 'shop_dim' OR table_name NOT IN (SELECT sink_table FROM resets)
)
SELECT * FROM untouched
UNION ALL
SELECT 'shop_dim', sink_table, list_filter(families, lambda name, place: list_position(families, name) = place), seq, 0
FROM rule_versions v
WHERE sink_table NOT IN (SELECT table_name FROM untouched WHERE name_space = 'shop_dim')
    AND NOT EXISTS (FROM resets r WHERE r.sink_table = v.sink_table AND (v.origin = 'snapshot' OR r.seq > v.seq))
QUALIFY row_number() OVER (PARTITION BY sink_table ORDER BY origin DESC, seq, source_table) = 1
