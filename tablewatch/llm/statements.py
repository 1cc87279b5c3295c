"""DuckDB reference queries for the exact corpus reports, over the ``documents`` and ``benchmark`` views.

The queries compare words directly, without hashes, anchors or signatures, so they validate the operators independently.
They expect one row per ``doc_id``.
"""

REPEATED_PASSAGE_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER onward AS run
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY place + 34 <= n_words
), repeated AS (
    SELECT doc_id, place FROM runs QUALIFY count(*) OVER (PARTITION BY run) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), items AS (
    SELECT item_id, least(len(words), 13) AS width, words FROM texts WHERE doc_id IS NULL AND len(words) > 0
), item_runs AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE doc_id IS NOT NULL
), runs AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER onward AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM placed)
    WINDOW onward AS (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM runs JOIN item_runs USING (width, run)
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS hit_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(hit_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
WHERE doc_id IS NOT NULL
"""

# Prefix filter: two sets with Jaccard similarity >= 0.8 must share a member among the size // 5 + 1 rarest of each.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct(if(len(words) < 2, words, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
               AS shingles
    FROM texts
), members AS (
    SELECT *, count(*) OVER (PARTITION BY shingle) AS holders
    FROM (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets)
), rarest AS (
    FROM members QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY holders, shingle) <= size // 5 + 1
), pairs AS (
    SELECT DISTINCT ours.doc_id AS a, theirs.doc_id AS b
    FROM rarest ours JOIN rarest theirs USING (shingle)
    WHERE ours.doc_id <> theirs.doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM pairs JOIN sets ours ON ours.doc_id = a JOIN sets theirs ON theirs.doc_id = b
    WHERE 100 * len(list_intersect(ours.shingles, theirs.shingles))
          >= 80 * list_unique(ours.shingles || theirs.shingles)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
