-- uses: writes
WITH steps AS (
    SELECT row_key, seq, rank, gone_at,
        max(value) FILTER (family = 'info' AND qualifier = 'nick_name') AS nick_name,
        max(value) FILTER (family = 'info' AND qualifier = 'level') AS level,
        max(value) FILTER (family = 'info' AND qualifier = 'region') AS region
    FROM writes WHERE sink_table = 'dim_user' GROUP BY ALL
), states AS (
    SELECT row_key, seq, rank, gone_at, [
        last_value(nick_name IGNORE NULLS) OVER life,
        last_value(level IGNORE NULLS) OVER life,
        last_value(region IGNORE NULLS) OVER life
    ] AS state
    FROM steps WINDOW life AS (PARTITION BY row_key, gone_at ORDER BY rank)
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY row_key, gone_at ORDER BY rank)
)
SELECT row_key, row_number() OVER (PARTITION BY row_key ORDER BY rank) AS version_no, coalesce(seq, 0) AS valid_from,
    coalesce(lead(seq) OVER (PARTITION BY row_key, gone_at ORDER BY rank), gone_at) AS valid_to,
    state[1] AS nick_name, state[2] AS level, state[3] AS region
FROM starts
