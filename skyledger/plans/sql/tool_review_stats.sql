-- Review statistics per route plus a network row, without filters.
WITH r AS (SELECT f.*, coalesce(d.route_label, f.route_id) AS route FROM fct_reviews_sentiment f LEFT JOIN dim_route d USING (route_id)),
g AS (
  SELECT route, count(*) AS total, avg(rating) AS ar,
    count(*) FILTER (WHERE is_promoter) AS p, count(*) FILTER (WHERE is_detractor) AS d,
    count(*) FILTER (WHERE is_detractor AND has_punctuality) AS neg_punct,
    count(*) FILTER (WHERE is_detractor AND has_baggage) AS neg_bag,
    count(*) FILTER (WHERE is_detractor AND has_staff_service) AS neg_staff,
    count(*) FILTER (WHERE is_detractor AND has_communication) AS neg_comm
  FROM r GROUP BY route_id, route
  UNION ALL
  SELECT '(network)', count(*), avg(rating), count(*) FILTER (WHERE is_promoter), count(*) FILTER (WHERE is_detractor),
    count(*) FILTER (WHERE is_detractor AND has_punctuality), count(*) FILTER (WHERE is_detractor AND has_baggage),
    count(*) FILTER (WHERE is_detractor AND has_staff_service), count(*) FILTER (WHERE is_detractor AND has_communication)
  FROM r
)
SELECT route, total, round(ar, 2) AS avg_rating, round(p * 100.0 / total, 1) AS pct_promo,
  round(d * 100.0 / total, 1) AS pct_detrac, neg_punct, neg_bag, neg_staff, neg_comm
FROM g
