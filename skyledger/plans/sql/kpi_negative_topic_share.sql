-- Per route and topic, the share of detractor reviews mentioning the topic.
WITH d AS (SELECT * FROM fct_reviews_sentiment WHERE is_detractor),
t AS (SELECT unnest(['punctuality', 'cabin_comfort', 'food_beverage', 'staff_service', 'cleanliness',
  'baggage', 'value_for_money', 'boarding', 'entertainment', 'communication']) AS topic)
SELECT d.route_id, t.topic, count(*) AS detractor_reviews,
  count(*) FILTER (WHERE d.topics LIKE '%' || t.topic || '%') AS topic_mentions,
  count(*) FILTER (WHERE d.topics LIKE '%' || t.topic || '%') / count(*) AS share
FROM d CROSS JOIN t GROUP BY 1, 2
