-- uses: writes
WITH moments AS (
    SELECT as_of, max(seq) AS position
    FROM (VALUES (DATE '2024-03-11'), (DATE '2024-03-18'), (DATE '2024-03-25')) days(as_of)
    JOIN change_messages ON (arrived_at AT TIME ZONE 'UTC') < as_of
    GROUP BY as_of
)
SELECT as_of, sink_table, row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq
FROM writes w JOIN moments ON w.seq <= position
WHERE gone_at IS NULL OR gone_at > position
GROUP BY ALL
