-- uses: json_documents, json_members
-- Each distinct dump row that is a JSON object.
SELECT row_no, source_table, coalesce(data, MAP {}) AS data
FROM (SELECT DISTINCT row_no, source_table FROM source_rows)
JOIN json_documents d ON d.origin = 'dump' AND d.id = row_no
LEFT JOIN (
    SELECT id, map(list(field ORDER BY field), list(value ORDER BY field)) AS data
    FROM json_members WHERE part = 'dump' GROUP BY id
) m ON m.id = row_no
