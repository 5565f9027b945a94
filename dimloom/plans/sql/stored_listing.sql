-- The catalog before the feeds begin, with each table's number of cells.
SELECT name_space, table_name, families, NULL::BIGINT AS created_seq,
    (SELECT count(*) FROM stored_cells WHERE sink_table = table_name AND name_space = 'shop_dim') AS cell_count
FROM stored_tables
