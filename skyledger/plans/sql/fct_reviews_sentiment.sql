-- Review fact: rating bucket, topic flags (LIKE semantics) and flight context.
WITH ctx AS (
  SELECT f.flight_id, f.route_id, f.flight_date, f.flight_status,
    coalesce(f.flight_status = 'On Time', false) AS is_on_time,
    coalesce(f.flight_status = 'Delayed' AND f.delay_min > 15, false) AS is_delayed,
    coalesce(f.flight_status = 'Cancelled', false) AS is_cancelled
  FROM flights f LEFT JOIN disruption_log d USING (flight_id)
)
SELECT r.review_id, r.booking_id, r.customer_id, r.flight_id, c.route_id, c.flight_date,
  r.review_date, r.rating, r.review_text, r.language, r.topics,
  CASE WHEN r.rating >= 4 THEN 'Promoter' WHEN r.rating <= 2 THEN 'Detractor' ELSE 'Passive' END AS sentiment_bucket,
  coalesce(r.rating >= 4, false) AS is_promoter, coalesce(r.rating <= 2, false) AS is_detractor,
  coalesce(r.rating = 3, false) AS is_passive,
  coalesce(r.topics LIKE '%punctuality%', false) AS has_punctuality,
  coalesce(r.topics LIKE '%cabin_comfort%', false) AS has_cabin_comfort,
  coalesce(r.topics LIKE '%food_beverage%', false) AS has_food_beverage,
  coalesce(r.topics LIKE '%staff_service%', false) AS has_staff_service,
  coalesce(r.topics LIKE '%cleanliness%', false) AS has_cleanliness,
  coalesce(r.topics LIKE '%baggage%', false) AS has_baggage,
  coalesce(r.topics LIKE '%value_for_money%', false) AS has_value_for_money,
  coalesce(r.topics LIKE '%boarding%', false) AS has_boarding,
  coalesce(r.topics LIKE '%entertainment%', false) AS has_entertainment,
  coalesce(r.topics LIKE '%communication%', false) AS has_communication,
  c.flight_status, c.is_on_time, c.is_delayed, c.is_cancelled
FROM customer_reviews r LEFT JOIN ctx c USING (flight_id)
