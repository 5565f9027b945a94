-- uses: message_texts
-- Messages and dump rows that are JSON objects. To keep their digits, numbers become strings that start with U+E000.
SELECT origin, id,
    replace(
        regexp_replace(body, '("(?:[^"\\]|\\.)*")|(-?[0-9][-+.0-9eE]*)', '\1"' || chr(57344) || '\2"', 'g'),
        '"' || chr(57344) || '"', '')::JSON AS document
FROM (
    SELECT 'topic' AS origin, seq AS id, message_text AS body FROM message_texts
    UNION ALL
    SELECT DISTINCT 'dump', row_no, row_json FROM source_rows
)
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
