"""Input schemas.

`seq` is the CDC log position. It gives changes and rule messages a shared order. Within a feed, rows
with the same `seq` are duplicates of one message.
"""

CHANGE_MESSAGES = "seq bigint, partition_no bigint, msg_offset bigint, arrived_at timestamp, msg_key string, value binary"
RULE_SNAPSHOT = "source_table string, sink_table string, sink_family string, sink_columns string, sink_row_key string"
RULE_MESSAGES = "seq bigint, value string"
CONSUMER_OFFSETS = (
    "group_id string, partition_no bigint, next_offset bigint, committed_at timestamp"
)
STORED_TABLES = "table_name string, name_space string, families array<string>"
STORED_CELLS = "sink_table string, row_key string, family string, qualifier string, value string, written_at timestamp"
SOURCE_ROWS = "row_no bigint, source_table string, read_seq bigint, row_json string"
REGION_SALES = (
    "userid bigint, order_no string, region string, product_no string, color_no string, "
    "sale_amount decimal(16,2), ts timestamp"
)

SCHEMAS_BY_TABLE = {
    "change_messages": CHANGE_MESSAGES,
    "rule_snapshot": RULE_SNAPSHOT,
    "rule_messages": RULE_MESSAGES,
    "consumer_offsets": CONSUMER_OFFSETS,
    "stored_tables": STORED_TABLES,
    "stored_cells": STORED_CELLS,
    "source_rows": SOURCE_ROWS,
    "region_sales": REGION_SALES,
}
