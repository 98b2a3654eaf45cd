-- Per route the ten best promoter and ten worst detractor reviews.
WITH r AS (SELECT * FROM fct_reviews_sentiment WHERE route_id IS NOT NULL),
best AS (
  SELECT route_id, 'best' AS kind,
    row_number() OVER (PARTITION BY route_id ORDER BY rating DESC, review_date DESC, review_id) AS rank,
    review_id, rating, review_text
  FROM r WHERE is_promoter
), worst AS (
  SELECT route_id, 'worst' AS kind,
    row_number() OVER (PARTITION BY route_id ORDER BY rating ASC, review_date DESC, review_id) AS rank,
    review_id, rating, review_text
  FROM r WHERE is_detractor
)
SELECT route_id, kind, rank::INTEGER AS rank, review_id, rating, review_text FROM best WHERE rank <= 10
UNION ALL
SELECT route_id, kind, rank::INTEGER, review_id, rating, review_text FROM worst WHERE rank <= 10
