-- uses: stored_listing, current_rules
SELECT * FROM stored_listing WHERE name_space <> 'shop_dim' OR table_name IN (SELECT sink_table FROM current_rules)
