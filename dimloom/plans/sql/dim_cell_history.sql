-- uses: writes
WITH starts AS (
    SELECT * FROM writes WHERE seq IS NOT NULL
    QUALIFY value IS DISTINCT FROM
        lag(value) OVER (PARTITION BY sink_table, row_key, family, qualifier, gone_at ORDER BY seq)
), spans AS (
    SELECT *, lead(seq) OVER (PARTITION BY sink_table, row_key, family, qualifier, gone_at ORDER BY seq) AS overwritten
    FROM starts
)
SELECT sink_table, row_key, family, qualifier, seq AS valid_from, coalesce(overwritten, gone_at) AS valid_to, value,
    CASE WHEN overwritten IS NOT NULL THEN 'overwrite' WHEN gone_at = next_reset THEN 'reset'
        WHEN gone_at = next_delete THEN 'delete' END AS ended_by
FROM spans
