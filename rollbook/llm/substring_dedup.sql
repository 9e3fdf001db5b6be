WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
  SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
  FROM placed
), judged AS (
  SELECT doc_id, word, place, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), covered AS (
  SELECT doc_id, word, place,
    bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed,
    bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 35 PRECEDING AND 1 PRECEDING) AS continues
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
  count(*) FILTER (removed AND continues IS NOT TRUE) AS n_intervals
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
