-- uses: message_texts, json_documents, json_members
-- Each distinct message with the parts of its envelope; data and old map field names to texts.
WITH maps AS (
    SELECT part, id, map(list(field ORDER BY field), list(value ORDER BY field)) AS texts
    FROM json_members GROUP BY ALL
)
SELECT m.*, d.id IS NOT NULL AS is_object,
    e.texts['database'] AS database_name, e.texts['table'] AS source_table, e.texts['type'] AS op,
    CASE WHEN regexp_full_match(d.document ->> '$.ts', chr(57344) || '-?[0-9]+')
        THEN try_cast(e.texts['ts'] AS BIGINT) END AS commit_s,
    CASE WHEN json_type(d.document -> '$.data') = 'OBJECT' THEN coalesce(n.texts, MAP {}) END AS data,
    o.texts AS old,
    coalesce(database_name = 'shop' AND op IN ('insert', 'update', 'delete', 'bootstrap-insert')
        AND n.texts IS NOT NULL, false) AS is_valid
FROM message_texts m
LEFT JOIN json_documents d ON d.origin = 'topic' AND d.id = m.seq
LEFT JOIN maps e ON e.part = 'envelope' AND e.id = m.seq
LEFT JOIN maps n ON n.part = 'data' AND n.id = m.seq
LEFT JOIN maps o ON o.part = 'old' AND o.id = m.seq
