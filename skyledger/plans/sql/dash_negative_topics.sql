-- Detractor reviews mentioning each of nine complaint topics.
SELECT count(*) FILTER (WHERE is_detractor AND has_punctuality) AS punctuality,
  count(*) FILTER (WHERE is_detractor AND has_cabin_comfort) AS cabin_comfort,
  count(*) FILTER (WHERE is_detractor AND has_food_beverage) AS food_beverage,
  count(*) FILTER (WHERE is_detractor AND has_staff_service) AS staff_service,
  count(*) FILTER (WHERE is_detractor AND has_baggage) AS baggage,
  count(*) FILTER (WHERE is_detractor AND has_communication) AS communication,
  count(*) FILTER (WHERE is_detractor AND has_value_for_money) AS value_for_money,
  count(*) FILTER (WHERE is_detractor AND has_cleanliness) AS cleanliness,
  count(*) FILTER (WHERE is_detractor AND has_boarding) AS boarding
FROM fct_reviews_sentiment
