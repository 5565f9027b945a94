-- uses: changes
WITH RECURSIVE key_moves AS (
    SELECT seq, source_table, old['id'] AS old_key, data['id'] AS new_key
    FROM changes
    WHERE op = 'update' AND source_table IS NOT NULL AND old_key <> '' AND new_key <> '' AND old_key <> new_key
), linked AS (
    SELECT m.*, n.seq AS successor
    FROM key_moves m
    ASOF LEFT JOIN key_moves n ON n.source_table = m.source_table AND n.old_key = m.new_key AND m.seq < n.seq
), chains AS (
    SELECT seq, new_key AS final_key, 1 AS moves FROM linked WHERE successor IS NULL
    UNION ALL
    SELECT l.seq, final_key, moves + 1 FROM linked l JOIN chains c ON l.successor = c.seq
)
SELECT seq, source_table, old_key, new_key, final_key, moves FROM key_moves JOIN chains USING (seq)
