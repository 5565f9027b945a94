-- uses: changes, change_fields_unpivot
WITH kinds AS (
    SELECT source_table, field, json_kind, count(*) AS occurrences, min(seq) AS first_seq, max(seq) AS last_seq,
        max(length(value))::INT AS max_chars
    FROM change_fields_unpivot GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM changes c WHERE c.source_table IS NOT DISTINCT FROM k.source_table) AS table_changes,
    count(nullif(json_kind, 'null')) OVER (PARTITION BY source_table, field) > 1 AS mixed_kinds
FROM kinds k
