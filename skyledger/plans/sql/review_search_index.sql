-- Character 2- and 3-gram TF-IDF vectors of the indexable reviews (3000-term vocabulary, unit length).
WITH docs AS (
  SELECT row_number() OVER () AS doc_no, review_id,
    regexp_replace(lower(review_text),
      '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2,}', ' ', 'g') AS t
  FROM fct_reviews_sentiment WHERE review_text <> ''
), pos AS (SELECT doc_no, review_id, t, unnest(range(1, length(t))) AS i FROM docs),
grams AS (
  SELECT doc_no, review_id, substring(t, i, 2) AS gram FROM pos
  UNION ALL SELECT doc_no, review_id, substring(t, i, 3) FROM pos WHERE i <= length(t) - 2
), tf AS (SELECT doc_no, review_id, gram, count(*) AS tf FROM grams GROUP BY ALL),
n AS (SELECT count(*) AS n FROM docs),
vocab AS (
  SELECT gram, ln((1 + (SELECT n FROM n)) / (1 + count(*))) + 1 AS idf
  FROM tf GROUP BY gram ORDER BY sum(tf) DESC, gram ASC LIMIT 3000
), w AS (SELECT tf.doc_no, tf.review_id, tf.gram, tf.tf * vocab.idf AS w FROM tf JOIN vocab USING (gram))
SELECT review_id, gram, min(weight) AS weight
FROM (SELECT review_id, gram, w / sqrt(sum(w * w) OVER (PARTITION BY doc_no)) AS weight FROM w)
GROUP BY review_id, gram
