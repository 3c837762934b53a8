WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
docs AS MATERIALIZED (FROM split),
words AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT row_id, word, place,
           CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS content
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT row_id, word, place,
           content IS NOT NULL AND count(*) OVER (PARTITION BY content) > 1 AS repeated
    FROM windows
),
covered AS (
    SELECT row_id, word, place,
           bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
),
outcomes AS (
    SELECT row_id, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN outcomes USING (row_id)
