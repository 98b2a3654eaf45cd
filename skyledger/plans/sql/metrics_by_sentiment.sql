-- Review metrics per sentiment bucket.
SELECT sentiment_bucket, count(*) AS reviews_count, avg(rating) AS average_review_rating,
  count(*) FILTER (WHERE is_promoter) AS promoter_count, count(*) FILTER (WHERE is_detractor) AS detractor_count
FROM fct_reviews_sentiment GROUP BY 1
