WITH counts AS (
    SELECT key_column, key_value, count(*) AS row_count FROM (
        SELECT unnest(['region', 'product_no', 'color_no', 'userid']) AS key_column,
            unnest([region, product_no, color_no, userid::TEXT]) AS key_value
        FROM region_sales
    ) GROUP BY ALL
), weighed AS (
    SELECT *, sum(row_count) OVER by_column AS total, count(*) OVER by_column AS distinct_values
    FROM counts WINDOW by_column AS (PARTITION BY key_column)
)
SELECT key_column, key_value, row_count, row_count / total AS share, distinct_values,
    ceil(64 * row_count / total)::INT AS salts
FROM weighed WHERE row_count * 100 >= total
