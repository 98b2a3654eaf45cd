-- Share of current bookings in premium cabins per route.
SELECT f.route_id, count(*) AS bookings,
  count(*) FILTER (WHERE b.fare_class IN ('Premium Economy', 'Business')) AS premium_bookings,
  count(*) FILTER (WHERE b.fare_class IN ('Premium Economy', 'Business')) / count(*) AS premium_share
FROM current_bookings b LEFT JOIN flights f USING (flight_id) GROUP BY 1
