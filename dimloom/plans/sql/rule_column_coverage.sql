-- uses: change_fields_unpivot, rule_versions
WITH wanted AS (
    SELECT DISTINCT source_table, unnest(listed) AS field, true AS is_listed FROM rule_versions WHERE valid_to IS NULL
), sent AS (
    SELECT source_table, field, count(*) AS seen, count(nullif(value, '')) AS filled
    FROM change_fields_unpivot WHERE source_table IN (SELECT source_table FROM wanted) GROUP BY ALL
), compared AS (
    SELECT *, translate(trim(field, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS loosely
    FROM wanted FULL JOIN sent USING (source_table, field)
)
SELECT source_table, field,
    CASE WHEN seen IS NULL THEN 'never_seen' WHEN is_listed THEN 'kept' ELSE 'pruned' END AS status,
    coalesce(seen, 0) AS seen, coalesce(filled, 0) AS filled,
    (
        SELECT min(o.field) FROM compared o
        WHERE c.seen IS NULL AND o.seen > 0 AND o.source_table = c.source_table AND o.loosely = c.loosely
    ) AS near_match
FROM compared c
