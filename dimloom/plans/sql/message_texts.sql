-- Each distinct message as text. Bad bytes are found by cutting the hex digits into UTF-8 sequences.
SELECT *,
    value IS NOT NULL AND try(decode(value)) IS NULL AS had_bad_bytes,
    CASE WHEN had_bad_bytes THEN array_to_string(list_transform(
        regexp_extract_all(hex(value),
            '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..'),
        lambda digits: coalesce(try(decode(unhex(digits))), chr(65533))), '')
    ELSE try(decode(value)) END AS message_text,
    (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_day
FROM (SELECT *, count(*) AS copies FROM change_messages GROUP BY ALL)
