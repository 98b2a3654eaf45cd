-- Per route review satisfaction with three complaint counts.
SELECT route_id, count(*) AS total, round(avg(rating), 2) AS avg_rating,
  round(count(*) FILTER (WHERE is_promoter) * 100.0 / count(*), 1) AS promo_pct,
  round(count(*) FILTER (WHERE is_detractor) * 100.0 / count(*), 1) AS detrac_pct,
  count(*) FILTER (WHERE is_detractor AND has_punctuality) AS neg_punctuality,
  count(*) FILTER (WHERE is_detractor AND has_staff_service) AS neg_staff_service,
  count(*) FILTER (WHERE is_detractor AND has_communication) AS neg_communication
FROM fct_reviews_sentiment WHERE route_id IS NOT NULL GROUP BY 1
