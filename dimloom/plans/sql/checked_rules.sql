-- uses: rule_records
-- The snapshot and the feed as one log, with each event's status.
SELECT *,
    list_filter(string_split(coalesce(sink_family, ''), ','), lambda entry: entry <> '') AS families,
    list_filter(string_split(coalesce(sink_columns, ''), ','), lambda entry: entry <> '') AS listed,
    if(op IN ('r', 'c', 'd'), op, 'u') AS acts_as,
    CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN origin = 'feed' AND (config_db, config_table) IS DISTINCT FROM ('shop_config', 'dim_rules') THEN 'foreign'
        WHEN NOT has_image THEN 'no_image'
        WHEN coalesce(source_table, '') = '' OR coalesce(sink_table, '') = '' THEN 'incomplete'
        WHEN op = 'd' THEN 'accepted'
        WHEN families = [] OR listed = [] OR coalesce(sink_row_key, '') = '' THEN 'incomplete'
        WHEN NOT list_contains(listed, sink_row_key) THEN 'key_not_kept'
        ELSE 'accepted'
    END AS status
FROM (
    SELECT 'snapshot' AS origin, 0::BIGINT AS seq, 'r' AS op, * FROM rule_snapshot
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM rule_records
)
