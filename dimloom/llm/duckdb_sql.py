"""Independent reference implementations of two reports, in DuckDB SQL over a `documents` view."""

_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

# Reference query for `plans.near_duplicate_groups`. Counts shared shingles for every pair that has at least one.
SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 2, 1)), lambda skipped: array_to_string(words[skipped + 1 : skipped + 3], ' ')
    )) AS shingle
    FROM ({_WORDS_SQL}) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = target
)
SELECT doc_id, n_shingles, (SELECT min(target) FROM reachable r WHERE r.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes
"""

# Reference query for `plans.language_model_scores`, excluding the learned `score`.
UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE checksums(doc_id, done, crc) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, done + 1,
        xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[done // 8 + 1]) >> (done % 8)) & 1))
    FROM checksums WHERE done < 8 * length(doc_id::VARCHAR)
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out, unnest(list_append(words, ' end')) AS token
    FROM ({_WORDS_SQL}) JOIN checksums USING (doc_id) WHERE done = 8 * length(doc_id::VARCHAR)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
