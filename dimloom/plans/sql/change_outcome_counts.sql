-- uses: ruled_messages
SELECT source_table, outcome, count(*) AS messages, sum(copies - 1)::BIGINT AS extra_copies
FROM ruled_messages GROUP BY ALL
