-- uses: writes, routed
WITH compared AS (
    SELECT seq, rank = min(rank) OVER (PARTITION BY sink_table, row_key, gone_at) AS is_first,
        value IS DISTINCT FROM
            lag(value) OVER (PARTITION BY sink_table, row_key, gone_at, family, qualifier ORDER BY rank) AS differs
    FROM writes
), effects AS (
    SELECT seq, CASE WHEN bool_or(is_first) THEN 'created' WHEN bool_or(differs) THEN 'changed' ELSE 'unchanged' END
        AS effect
    FROM compared GROUP BY seq
    UNION
    SELECT next_delete, 'removed' FROM writes WHERE next_reset IS NULL OR next_delete < next_reset
)
SELECT sink_table, arrival_day,
    count(*) FILTER (effect = 'created') AS created,
    count(*) FILTER (effect = 'changed') AS changed,
    count(*) FILTER (effect = 'unchanged') AS unchanged,
    count(*) FILTER (effect = 'removed') AS removed,
    count(*) FILTER (effect IS NULL) AS absent_deletes
FROM routed LEFT JOIN effects USING (seq) GROUP BY ALL
