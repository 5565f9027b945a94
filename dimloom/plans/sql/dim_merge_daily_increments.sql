-- uses: message_texts, routed, routed_fields
WITH days AS (
    SELECT arrival_day, max(max(seq)) OVER (ORDER BY arrival_day) AS highest FROM message_texts GROUP BY arrival_day
), deletes AS (
    SELECT d.arrival_day, sink_table, row_key, max(seq) AS deleted_at
    FROM routed r JOIN days d ON r.arrival_day <= d.arrival_day WHERE op = 'delete' GROUP BY ALL
), cells AS (
    SELECT arrival_day, sink_table, row_key, family, qualifier, arg_max(length(value), seq) AS chars, max(seq) AS seq
    FROM routed_fields JOIN days ON (arrived_at AT TIME ZONE 'UTC')::DATE <= arrival_day
    WHERE value <> '' AND (next_reset IS NULL OR next_reset > highest) GROUP BY ALL
)
SELECT arrival_day, sink_table, count(DISTINCT row_key) AS row_count, count(*) AS cell_count,
    sum(chars)::BIGINT AS value_chars, max(seq) AS last_seq
FROM cells LEFT JOIN deletes USING (arrival_day, sink_table, row_key)
WHERE deleted_at IS NULL OR deleted_at < seq
GROUP BY ALL
