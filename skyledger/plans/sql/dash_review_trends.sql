-- Per-route review volume, mean rating, promoter and detractor shares, NPS proxy.
WITH g AS (
  SELECT route_id, count(*) AS reviews, avg(rating) AS ar,
    count(*) FILTER (WHERE is_promoter) * 100.0 / count(*) AS p,
    count(*) FILTER (WHERE is_detractor) * 100.0 / count(*) AS d
  FROM fct_reviews_sentiment GROUP BY 1
)
SELECT g.route_id, coalesce(r.route_label, g.route_id) AS route_label,
  coalesce(r.route_type, 'Unknown') AS route_type, g.reviews,
  round(g.ar, 2) AS avg_rating, round(g.p, 1) AS pct_promoter, round(g.d, 1) AS pct_detractor,
  round(g.p - g.d, 1) AS nps_proxy
FROM g LEFT JOIN dim_route r USING (route_id)
