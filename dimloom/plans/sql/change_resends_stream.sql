-- uses: changes
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS sends, source_table, op
FROM changes GROUP BY value, source_table, op HAVING sends > 1
