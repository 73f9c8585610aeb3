-- DuckDB lower-cases letter by letter, so the dotted I and the final sigma are mapped beforehand.
WITH lowered AS (
    SELECT doc_id, lang,
           lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
    FROM documents
)
SELECT lang, word, count(*) AS occurrences, count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, lang, unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}_]+')) AS word FROM lowered)
GROUP BY lang, word
