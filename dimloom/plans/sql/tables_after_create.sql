-- uses: stored_listing, rule_versions
SELECT * FROM stored_listing
UNION ALL
SELECT 'shop_dim', sink_table, list_filter(families, lambda name, place: list_position(families, name) = place), seq, 0
FROM rule_versions
WHERE valid_to IS NULL AND sink_table NOT IN (SELECT table_name FROM stored_tables WHERE name_space = 'shop_dim')
QUALIFY row_number() OVER (PARTITION BY sink_table ORDER BY origin DESC, seq, source_table) = 1
