WITH texts AS (
  SELECT row_number() OVER (ORDER BY source, text) AS text_id, *,
    sha256(text) AS fingerprint,
    regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
  FROM (
    SELECT source, coalesce(text, '') AS text, min(doc_id) AS first_id FROM documents GROUP BY ALL
  )
), lines AS (
  SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
    regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS plain
  FROM (
    SELECT text_id, source, first_id, fingerprint, unnest(string_split(text, chr(10))) AS line
    FROM texts
  )
), tallied AS (
  SELECT *, count(DISTINCT text_id) OVER (PARTITION BY source, plain) > 10 AS frequent
  FROM lines WHERE len(words) > 0
), weighed AS (
  SELECT *, sum(if(frequent, length(line), 0)) OVER (PARTITION BY text_id) AS shared,
    2 * shared > sum(length(line)) OVER (PARTITION BY text_id) AS is_copy
  FROM tallied
), marked AS (
  SELECT *, frequent AND NOT (
    2 * count(DISTINCT text_id) FILTER (is_copy) OVER same > count(DISTINCT text_id) OVER same
    AND count(DISTINCT text_id) FILTER (NOT is_copy) OVER same <= 10
    AND text_id = first_value(text_id) OVER (same ORDER BY is_copy DESC, first_id, fingerprint)
  ) AS removed
  FROM weighed WINDOW same AS (PARTITION BY source, plain)
), line_counts AS (
  SELECT text_id, count(*) - count(DISTINCT line) AS dup_lines,
    count(*) FILTER (removed) AS removed_lines, sum(len(words)) FILTER (removed) AS removed_words
  FROM marked GROUP BY text_id
), windows AS (
  SELECT text_id, place, string_agg(word, ' ') OVER (
    PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
  ) AS five
  FROM (SELECT text_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
), repeated AS (
  SELECT text_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY text_id, five) > 1
), repeat_counts AS (
  SELECT text_id, count(DISTINCT covered) AS repeat_words
  FROM (SELECT text_id, unnest(range(place, place + 5)) AS covered FROM repeated)
  GROUP BY text_id
), counted AS (
  SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(texts.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(texts.text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
    coalesce(dup_lines, 0) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
    coalesce(removed_lines, 0) AS n_removed_lines,
    (len(words) - coalesce(removed_words, 0))::BIGINT AS n_left_words
  FROM documents
  JOIN texts ON texts.source IS NOT DISTINCT FROM documents.source
    AND texts.text = coalesce(documents.text, '')
  LEFT JOIN line_counts USING (text_id) LEFT JOIN repeat_counts USING (text_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
  n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
  NOT base_failed AND n_left_words >= 10 AND 4 * n_left_words >= n_words AS kept,
  n_removed_lines, n_left_words
FROM counted
