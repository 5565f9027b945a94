-- uses: changes
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, source_table,
    count(*) FILTER (op = 'insert') AS inserts,
    count(*) FILTER (op = 'update') AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER (op = 'bootstrap-insert') AS bootstrap_inserts,
    count(*) FILTER (delay > 60) AS delayed,
    max(delay) AS max_delay_s
FROM (SELECT *, floor(epoch(arrived_at))::BIGINT - commit_s AS delay FROM changes)
GROUP BY ALL
