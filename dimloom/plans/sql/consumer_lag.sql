WITH owed AS (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM consumer_offsets)) AS group_id
    FROM (SELECT DISTINCT seq, partition_no, msg_offset, arrived_at, octet_length(value) AS bytes FROM change_messages)
), checked AS (
    SELECT *, coalesce(msg_offset >= next_offset, true) AS pending
    FROM owed LEFT JOIN consumer_offsets USING (group_id, partition_no)
)
SELECT group_id, partition_no, next_offset, count(*) FILTER (pending) AS pending_messages,
    coalesce(sum(bytes) FILTER (pending), 0)::BIGINT AS pending_bytes,
    min(arrived_at) FILTER (pending) AS oldest_pending_at
FROM checked GROUP BY ALL
