-- Top 8 reviews by TF-IDF cosine similarity to the query 'delayed flight lost baggage'.
WITH docs AS (
  SELECT row_number() OVER () AS doc_no, review_id, route_id, sentiment_bucket,
    regexp_replace(lower(review_text),
      '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]{2,}', ' ', 'g') AS t
  FROM fct_reviews_sentiment WHERE review_text <> ''
), pos AS (SELECT doc_no, t, unnest(range(1, length(t))) AS i FROM docs),
grams AS (
  SELECT doc_no, substring(t, i, 2) AS gram FROM pos
  UNION ALL SELECT doc_no, substring(t, i, 3) FROM pos WHERE i <= length(t) - 2
), tf AS (SELECT doc_no, gram, count(*) AS tf FROM grams GROUP BY ALL),
n AS (SELECT count(*) AS n FROM docs),
vocab AS (
  SELECT gram, ln((1 + (SELECT n FROM n)) / (1 + count(*))) + 1 AS idf
  FROM tf GROUP BY gram ORDER BY sum(tf) DESC, gram ASC LIMIT 3000
), w AS (SELECT tf.doc_no, tf.gram, tf.tf * vocab.idf AS w FROM tf JOIN vocab USING (gram)),
dv AS (SELECT doc_no, gram, w / sqrt(sum(w * w) OVER (PARTITION BY doc_no)) AS weight FROM w),
q AS (SELECT 'delayed flight lost baggage' AS t),
qpos AS (SELECT t, unnest(range(1, length(t))) AS i FROM q),
qgrams AS (
  SELECT substring(t, i, 2) AS gram FROM qpos UNION ALL SELECT substring(t, i, 3) FROM qpos WHERE i <= length(t) - 2
), qw AS (SELECT gram, count(*) * vocab.idf AS w FROM qgrams JOIN vocab USING (gram) GROUP BY gram, vocab.idf),
qv AS (SELECT gram, w / sqrt(sum(w * w) OVER ()) AS q FROM qw),
scores AS (SELECT doc_no, sum(weight * q) AS s FROM dv JOIN qv USING (gram) GROUP BY doc_no),
ranked AS (
  SELECT d.review_id, d.route_id, d.sentiment_bucket, round(coalesce(s.s, 0.0), 12) AS similarity_score
  FROM docs d LEFT JOIN scores s USING (doc_no)
)
SELECT row_number() OVER (ORDER BY similarity_score DESC, review_id)::INTEGER AS rank, review_id, route_id,
  sentiment_bucket, similarity_score
FROM ranked ORDER BY similarity_score DESC, review_id LIMIT 8
