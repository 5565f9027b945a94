-- uses: envelopes, changes
WITH markers AS (
    SELECT seq AS start_seq, source_table, op, lead(seq) OVER by_table AS end_seq, lead(op) OVER by_table AS end_op
    FROM envelopes
    WHERE database_name = 'shop' AND source_table IS NOT NULL AND op IN ('bootstrap-start', 'bootstrap-complete')
    WINDOW by_table AS (PARTITION BY source_table ORDER BY seq)
)
SELECT start_seq, m.source_table, end_seq,
    CASE end_op WHEN 'bootstrap-complete' THEN 'complete' WHEN 'bootstrap-start' THEN 'superseded' ELSE 'open' END
        AS status,
    count(c.seq) AS rows_sent,
    count(DISTINCT nullif(c.data[if(c.source_table IN ('coupon', 'dict'), 'code', 'id')], '')) AS distinct_keys
FROM markers m
LEFT JOIN changes c ON c.source_table = m.source_table AND c.op = 'bootstrap-insert'
    AND c.seq > start_seq AND (end_seq IS NULL OR c.seq < end_seq)
WHERE m.op = 'bootstrap-start'
GROUP BY ALL
