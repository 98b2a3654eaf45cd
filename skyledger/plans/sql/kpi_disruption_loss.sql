-- Cancelled flights times the route's mean revenue per operated flight.
WITH rev AS (
  SELECT flight_id, sum(round(ticket_price_usd * 100)::BIGINT + round(ancillary_revenue_usd * 100)::BIGINT) AS rc
  FROM current_bookings WHERE booking_status IN ('Flown', 'Confirmed') GROUP BY 1
), g AS (
  SELECT f.route_id,
    count(*) FILTER (WHERE f.flight_status = 'Cancelled') AS cancelled_flights,
    sum(coalesce(rev.rc, 0)) FILTER (WHERE f.flight_status IS DISTINCT FROM 'Cancelled') AS r,
    count(*) FILTER (WHERE f.flight_status IS DISTINCT FROM 'Cancelled') AS n
  FROM flights f LEFT JOIN rev USING (flight_id) GROUP BY 1
)
SELECT route_id, cancelled_flights,
  CASE WHEN n > 0 THEN r / 100.0 / n END AS avg_revenue_per_flight,
  cancelled_flights * CASE WHEN n > 0 THEN r / 100.0 / n END AS revenue_loss_usd
FROM g
