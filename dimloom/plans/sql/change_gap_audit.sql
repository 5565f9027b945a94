-- uses: changes
WITH paired AS (
    SELECT seq, source_table, data['id'] AS row_key, op, old,
        lag(seq) OVER by_row AS previous_seq, lag(op) OVER by_row AS previous_op, lag(data) OVER by_row AS previous
    FROM changes WHERE source_table IS NOT NULL AND data['id'] <> ''
    WINDOW by_row AS (PARTITION BY source_table, data['id'] ORDER BY seq)
), claims AS (
    SELECT *, unnest(map_keys(old)) AS field
    FROM paired WHERE op = 'update' AND NOT map_contains(old, 'id') AND previous_op <> 'delete'
)
SELECT seq, field, source_table, row_key, previous_seq, old[field] AS claimed_value, previous[field] AS previous_value
FROM claims WHERE map_contains(previous, field) AND old[field] IS DISTINCT FROM previous[field]
