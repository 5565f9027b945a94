-- uses: dim_merge_into_store, routed_fields
SELECT sink_table, row_key, family, qualifier, c.value, min(f.seq) AS cleared_seq,
    arg_min(if(f.value IS NULL, 'null', 'empty'), f.seq) AS cleared_to, count(*) AS clearings
FROM dim_merge_into_store c JOIN routed_fields f USING (sink_table, row_key, family, qualifier)
WHERE c.value <> '' AND coalesce(f.value, '') = '' AND (c.seq IS NULL OR f.seq > c.seq)
GROUP BY ALL
