-- uses: dim_sync, routed, resets
WITH alive AS (
    SELECT * FROM routed c
    WHERE NOT EXISTS (FROM resets r WHERE r.sink_table = c.sink_table AND r.seq > c.seq)
    QUALIFY NOT bool_or(op = 'delete') OVER (PARTITION BY sink_table, row_key ORDER BY arrived_at DESC, seq DESC)
), by_arrival AS (
    SELECT * FROM (SELECT *, unnest(field_names) AS qualifier, unnest(field_values) AS arrival_value FROM alive)
    WHERE arrival_value <> ''
    QUALIFY row_number() OVER (
        PARTITION BY sink_table, row_key, family, qualifier ORDER BY arrived_at DESC, seq DESC) = 1
)
SELECT sink_table, row_key, family, qualifier, value AS log_value, arrival_value
FROM dim_sync FULL JOIN by_arrival USING (sink_table, row_key, family, qualifier)
WHERE value IS DISTINCT FROM arrival_value
