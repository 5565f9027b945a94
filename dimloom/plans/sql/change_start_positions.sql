WITH placed AS (
    SELECT seq, m.partition_no, msg_offset, arrived_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AS is_new,
        msg_offset >= o.next_offset AS is_due,
        unnest(['earliest', 'latest', 'committed_or_earliest', 'committed_or_latest']) AS start_mode
    FROM change_messages m
    LEFT JOIN consumer_offsets o ON o.partition_no = m.partition_no AND group_id = 'dim_sync'
)
SELECT start_mode, partition_no, count(DISTINCT seq) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS next_offset
FROM placed
WHERE CASE start_mode
    WHEN 'earliest' THEN true
    WHEN 'latest' THEN is_new
    WHEN 'committed_or_earliest' THEN coalesce(is_due, true)
    ELSE coalesce(is_due, is_new) END
GROUP BY start_mode, partition_no
