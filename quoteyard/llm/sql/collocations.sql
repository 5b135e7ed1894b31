WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
  FROM (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
  )
), counts AS (
  SELECT lang, phrase, count(*) AS a
  FROM (
    SELECT lang, unnest(flatten([
      [array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
      FOR size IN range(1, 6)
    ])) AS phrase
    FROM pieces
  )
  GROUP BY ALL HAVING a >= 100
), cuts AS (
  SELECT *, unnest(range(1, len(words))) AS k
  FROM (SELECT *, string_split(phrase, ' ') AS words FROM counts)
), covered AS (
  SELECT lang, a, array_to_string(words[k : upto], ' ') AS phrase
  FROM (SELECT *, unnest(range(k + 1, len(words) + 1)) AS upto FROM cuts)
  WHERE upto - k + 1 < len(words)
), scored AS (
  SELECT c.lang, c.phrase, c.a, head.a AS l, rest.a AS r, n,
    (1000 * c.a::HUGEINT * n // (head.a::HUGEINT * rest.a))::BIGINT AS score
  FROM (FROM cuts ANTI JOIN covered USING (lang, phrase, a)) c
  JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[: k], ' ')
  JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1 :], ' ')
  JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) t ON t.lang = c.lang
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  * EXCLUDE (lang)
FROM scored
QUALIFY rank <= 2000
