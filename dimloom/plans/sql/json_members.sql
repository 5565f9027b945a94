-- uses: json_documents
-- The top-level members of each envelope, of its data and old objects, and of each dump row.
WITH objects AS (
    SELECT CASE origin WHEN 'topic' THEN 'envelope' ELSE 'dump' END AS part, id, document AS object FROM json_documents
    UNION ALL SELECT 'data', id, document -> '$.data' FROM json_documents WHERE origin = 'topic'
    UNION ALL SELECT 'old', id, document -> '$.old' FROM json_documents WHERE origin = 'topic'
), entries AS (
    SELECT part, id, unnest(map_entries(try_cast(object AS MAP(VARCHAR, JSON)))) AS entry
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT part, id, entry.key AS field,
    CASE WHEN starts_with(entry.value ->> '$', chr(57344)) THEN 'number'
        ELSE coalesce(replace(lower(json_type(entry.value)), 'varchar', 'string'), 'null') END AS json_kind,
    regexp_replace(entry.value ->> '$', '"?' || chr(57344) || '([^"]*)"?', '\1', 'g') AS value
FROM entries
