-- uses: synced_rows
WITH forms(qualifier, form) AS (
    VALUES ('price', '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)'), ('weight', '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)'),
        ('stock', '[-+]?[0-9]+'), ('brand_id', '[-+]?[0-9]+'), ('category_id', '[-+]?[0-9]+'),
        ('is_sale', 'true|false|1|0'), ('create_time', '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}')
), checked AS (
    SELECT row_key, info, count(info[qualifier]) AS present, map(list(qualifier), list(
        CASE WHEN regexp_full_match(trim(info[qualifier], ' '), form) THEN trim(info[qualifier], ' ') END)) AS fit
    FROM (SELECT *, unnest((SELECT list(forms) FROM forms), recursive := true) FROM synced_rows)
    WHERE sink_table = 'dim_sku' GROUP BY ALL
)
SELECT row_key, info['name'] AS name, info['type'] AS type,
    try_cast(fit['price'] AS DECIMAL(16, 2)) AS price, try_cast(fit['weight'] AS DECIMAL(16, 4)) AS weight,
    try_cast(fit['stock'] AS BIGINT) AS stock, try_cast(fit['brand_id'] AS BIGINT) AS brand_id,
    try_cast(fit['category_id'] AS BIGINT) AS category_id, fit['is_sale'] IN ('true', '1') AS is_sale,
    try_strptime(fit['create_time'], '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS create_time,
    CASE WHEN json_valid(info['attrs']) THEN info['attrs'] ->> '$.color' END AS color,
    (present - list_count([price::TEXT, weight::TEXT, stock::TEXT, brand_id::TEXT, category_id::TEXT,
        is_sale::TEXT, create_time::TEXT]))::INT AS bad_cells
FROM checked
