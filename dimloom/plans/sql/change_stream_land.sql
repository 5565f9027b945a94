-- uses: message_texts
SELECT seq, partition_no, msg_offset, arrival_day, message_text, had_bad_bytes
FROM message_texts WHERE value IS NOT NULL
