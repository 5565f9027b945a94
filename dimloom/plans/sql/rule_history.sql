-- uses: rule_versions
SELECT source_table, origin, seq AS valid_from, valid_to, sink_table, family, sink_row_key,
    list_sort(list_distinct(listed)) AS kept_columns
FROM rule_versions
