-- Daily review counts and NPS proxy per route.
SELECT f.route_id, r.review_date, count(*) AS reviews,
  count(*) FILTER (WHERE r.rating >= 4) AS promoters, count(*) FILTER (WHERE r.rating <= 2) AS detractors,
  100.0 * (count(*) FILTER (WHERE r.rating >= 4) - count(*) FILTER (WHERE r.rating <= 2)) / count(*) AS nps_proxy
FROM customer_reviews r LEFT JOIN flights f USING (flight_id) GROUP BY 1, 2
