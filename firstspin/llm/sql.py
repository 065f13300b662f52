"""DuckDB reference implementations of selected queries, used to verify results in tests.

They use no indexes, sketches or hashing, so they are only suitable for small tables.
"""

from firstspin.llm.corpus import WORD_PATTERN

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}') AS words
    FROM documents
), places AS (
    SELECT doc, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), ngrams AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(lower(word), ' ') OVER run AS ngram
    FROM places
    WINDOW run AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(size - 4, 1)
    UNION ALL
    SELECT doc, text FROM texts WHERE len(words) = 0
), sized AS MATERIALIZED (
    SELECT doc, ngram, count(*) OVER (PARTITION BY doc) AS size FROM ngrams
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM sized a JOIN sized b USING (ngram)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach(doc, class_id) AS (
    SELECT doc, doc_id FROM texts
    UNION
    SELECT other, class_id FROM reach JOIN links USING (doc)
)
SELECT doc_id, class_id, n_links
FROM texts
JOIN (SELECT doc, min(class_id) AS class_id FROM reach GROUP BY doc) USING (doc)
JOIN (SELECT doc, count(*) - 1 AS n_links FROM links GROUP BY doc) USING (doc)
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}') AS words
    FROM documents
), places AS MATERIALIZED (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS MATERIALIZED (
    SELECT DISTINCT CAST(item_id AS VARCHAR) AS item, unnest([
        words[start:start + 9] FOR start IN generate_series(1, greatest(len(words) - 9, 1))
    ]) AS phrase
    FROM (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}') AS words FROM benchmark)
    WHERE len(words) > 0
), phrases AS MATERIALIZED (
    SELECT row_number() OVER () AS id, phrase FROM (SELECT DISTINCT phrase FROM windows)
), terms AS MATERIALIZED (
    SELECT id, len(phrase) AS size, unnest(phrase) AS word,
           generate_subscripts(phrase, 1) - 1 AS step
    FROM phrases
), rarest AS MATERIALIZED (
    SELECT id, word, step
    FROM terms LEFT JOIN (SELECT word, count(*) AS uses FROM places GROUP BY word) USING (word)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY uses NULLS FIRST, step) = 1
), probes AS (
    SELECT doc, id, size, start, step, word, shift, start + step + shift AS place
    FROM (SELECT doc, id, place - step AS start, unnest(range(-2, 3)) AS shift
          FROM rarest JOIN places USING (word))
    JOIN terms USING (id)
), matches AS MATERIALIZED (
    SELECT doc, id, size, start, count_if(shift = 0) = size AS is_exact
    FROM probes JOIN places USING (doc, place, word)
    GROUP BY doc, id, size, start
    HAVING count(DISTINCT step) = size
), hits AS (
    SELECT doc, count(DISTINCT place) AS n_hit
    FROM (SELECT doc, unnest(range(start, start + size)) AS place FROM matches WHERE is_exact)
    GROUP BY doc
), found AS (
    SELECT doc, count(*) FILTER (is_exact) AS n_items, count(*) FILTER (NOT is_exact) AS n_near,
           string_agg(item, ',' ORDER BY item) FILTER (is_exact) AS items
    FROM (SELECT doc, item, bool_or(is_exact) AS is_exact
          FROM matches JOIN phrases USING (id) JOIN windows USING (phrase)
          WHERE item IS NOT NULL
          GROUP BY doc, item)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated,
       coalesce(n_near, 0) AS n_near_items
FROM texts LEFT JOIN hits USING (doc) LEFT JOIN found USING (doc)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER run AS shingle
    FROM places
    WINDOW run AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(size - 4, 1)
), sized AS MATERIALIZED (
    SELECT doc, shingle, count(*) OVER (PARTITION BY doc) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach(doc, component_id) AS (
    SELECT doc, doc_id FROM texts
    UNION
    SELECT other, component_id FROM reach JOIN links USING (doc)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
JOIN (SELECT doc, min(component_id) AS component_id FROM reach GROUP BY doc) USING (doc)
LEFT JOIN (SELECT DISTINCT doc, size FROM sized) USING (doc)
"""

BENCHMARK_SEARCH_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, terms, len(terms) AS n,
           count(*) OVER () AS all_documents, CAST(sum(len(terms)) OVER () AS BIGINT) AS all_terms
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}') AS terms FROM documents)
    WHERE len(terms) > 0
), postings AS (
    SELECT doc, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc, unnest(terms) AS term FROM texts) GROUP BY doc, term
), asked AS (
    SELECT item_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scores AS (
    SELECT item_id, doc_id, CAST(sum(
        CAST(floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * all_documents // all_terms)))
    ) AS BIGINT) AS score
    FROM asked JOIN postings USING (term) JOIN texts USING (doc)
    GROUP BY item_id, doc, doc_id
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
