-- uses: change_stream_land, route_as_of, dim_wide_export, fact_changes_split_stream, change_rejects_quarantine
SELECT output_name, part_name, count(*) AS record_count, min(seq) AS min_seq, max(seq) AS max_seq
FROM (
    SELECT 'archive' AS output_name, arrival_day::VARCHAR AS part_name, seq FROM change_stream_land
    UNION ALL SELECT 'routed', sink_table, seq FROM route_as_of
    UNION ALL SELECT 'cells', sink_table, seq FROM dim_merge_into_store
    UNION ALL SELECT 'wide', sink_table, last_seq FROM dim_wide_export
    UNION ALL SELECT 'facts', source_table, seq FROM fact_changes_split_stream
    UNION ALL SELECT 'rejects', reason, seq FROM change_rejects_quarantine
)
GROUP BY ALL
