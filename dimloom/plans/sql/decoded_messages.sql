-- uses: message_texts
SELECT seq, message_text, had_bad_bytes FROM message_texts WHERE value IS NOT NULL
