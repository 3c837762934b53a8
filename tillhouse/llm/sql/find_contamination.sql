WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
),
words AS (
    SELECT row_id, id, is_item, least(len(words), 13) AS width,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
ahead AS (
    SELECT *,
           list(word) OVER (
               PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
           ) AS next_words
    FROM words
),
windows AS (SELECT id, width, next_words FROM ahead WHERE is_item AND len(next_words) = width),
candidates AS (
    SELECT row_id, place, widths.width, next_words[:widths.width] AS next_words
    FROM ahead, (SELECT DISTINCT width FROM windows) AS widths
    WHERE NOT is_item
),
hits AS (
    SELECT row_id, id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM candidates JOIN windows USING (width, next_words)
),
outcomes AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN outcomes USING (row_id)
WHERE NOT is_item
