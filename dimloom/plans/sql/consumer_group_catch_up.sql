-- uses: ruled_messages, dim_merge_into_store
WITH commits AS (
    SELECT partition_no, next_offset AS start_offset FROM consumer_offsets WHERE group_id = 'dim_sync'
), written AS (
    SELECT seq, count(*) AS cells FROM dim_merge_into_store GROUP BY seq
)
SELECT partition_no, start_offset, count(seq) FILTER (pending) AS messages,
    count(*) FILTER (pending AND outcome = 'applied') AS routed,
    count(*) FILTER (pending AND outcome IN ('malformed', 'missing_key')) AS rejected,
    coalesce(sum(cells) FILTER (pending), 0)::BIGINT AS live_cells,
    coalesce(max(msg_offset) FILTER (pending) + 1, start_offset) AS next_offset
FROM (
    SELECT *, coalesce(msg_offset >= start_offset, start_offset IS NULL) AS pending
    FROM ruled_messages LEFT JOIN written USING (seq) FULL JOIN commits USING (partition_no)
)
GROUP BY partition_no, start_offset
