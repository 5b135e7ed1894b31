WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
  FROM worded
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
  ) AS shingle
  FROM placed QUALIFY place <= greatest(n_words - 5, 0)
), sizes AS (
  SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), sharing AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY ALL
), links AS (
  SELECT sharing.doc_id, other
  FROM sharing JOIN sizes a ON a.doc_id = sharing.doc_id JOIN sizes b ON b.doc_id = other
  WHERE 5 * shared >= 4 * (a.size + b.size - shared)
), reached (doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id,
  (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
  doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
