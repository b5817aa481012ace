"""DuckDB reference queries over ``documents`` and ``benchmark`` for exactly specified results.

These compare shingles and windows by brute force, so they are only suitable for small tables.
``UNIGRAM_SCORES_SQL`` also reads the training document ids from a ``training`` table.
"""

_NUMBERED_CTE = r"""
numbered AS MATERIALIZED (
  SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS lowered
  FROM documents)"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE {_NUMBERED_CTE},
words AS (SELECT n, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS w FROM numbered),
shingles AS (
  SELECT DISTINCT n,
         unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))])
           AS shingle
  FROM words WHERE len(w) > 0),
sizes AS (SELECT n, count(*) AS size FROM shingles GROUP BY n),
links AS MATERIALIZED (
  SELECT a, b
  FROM (SELECT x.n AS a, y.n AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
  JOIN sizes x ON x.n = a JOIN sizes y ON y.n = b
  WHERE 100 * shared >= 90 * (x.size + y.size - shared)),
reached(n, other) AS (
  SELECT n, n FROM numbered UNION SELECT n, b FROM reached JOIN links ON a = other)
SELECT d.doc_id, coalesce(any_value(size), 0) AS n_shingles, min(o.doc_id) AS component_id
FROM numbered d
LEFT JOIN sizes ON sizes.n = d.n JOIN reached ON reached.n = d.n JOIN numbered o ON o.n = other
GROUP BY d.n, d.doc_id"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH {_NUMBERED_CTE},
words AS (
  SELECT n, doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM numbered),
items AS (
  SELECT item_id::VARCHAR AS item,
         regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w,
         least(len(w), 13) AS width
  FROM benchmark WHERE len(w) > 0),
windows AS (
  SELECT item, unnest([array_to_string(w[i:i + width - 1], ' ')
                       FOR i IN range(1, len(w) - width + 2)]) AS run
  FROM items),
runs AS (
  SELECT n, width, unnest(range(1, len(w) - width + 2)) AS start,
         unnest([array_to_string(w[i:i + width - 1], ' ')
                 FOR i IN range(1, len(w) - width + 2)]) AS run
  FROM (SELECT n, w, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM words)),
hits AS (
  SELECT n, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
         string_agg(DISTINCT item, ',' ORDER BY item) AS listed
  FROM (SELECT n, item, unnest(range(start, start + width)) AS word
        FROM runs JOIN windows USING (run))
  GROUP BY n)
SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM words LEFT JOIN hits USING (n)"""

UNIGRAM_SCORES_SQL = rf"""
WITH {_NUMBERED_CTE},
tokens AS (
  SELECT n, doc_id, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || [' ']) AS token
  FROM numbered),
counts AS (
  SELECT token, count(*) AS seen FROM tokens
  WHERE doc_id IN (SELECT doc_id FROM training) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1)
                 / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY n, doc_id"""

BASE_QUALITY_RULES_SQL = rf"""
WITH {_NUMBERED_CTE},
words AS (
  SELECT n, doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w,
         [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
  FROM numbered),
runs AS (
  SELECT n, unnest(range(1, len(w) - 1)) AS start, unnest(list_zip(w, w[2:], w[3:], true)) AS run
  FROM words),
repeats AS (
  SELECT n, count(DISTINCT word) AS repeated
  FROM (SELECT n, unnest([start, start + 1, start + 2]) AS word
        FROM (SELECT n, start FROM runs QUALIFY count(*) OVER (PARTITION BY n, run) > 1))
  GROUP BY n)
SELECT doc_id, len(w) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM words LEFT JOIN repeats USING (n)"""
