-- uses: dim_merge_into_store
SELECT sink_table, row_key, list(family || ':' || qualifier ORDER BY family, qualifier) AS column_names,
    list(value ORDER BY family, qualifier) AS column_values, max(seq) AS last_seq
FROM dim_merge_into_store GROUP BY ALL
