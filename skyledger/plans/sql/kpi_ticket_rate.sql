-- Support tickets per flown booking by route and month of the flight.
WITH fl AS (SELECT flight_id, route_id, date_trunc('month', flight_date)::DATE AS month_start FROM flights),
fb AS (
  SELECT fl.route_id, fl.month_start, count(*) AS n FROM current_bookings b JOIN fl USING (flight_id)
  WHERE b.booking_status = 'Flown' GROUP BY 1, 2
), tk AS (
  SELECT fl.route_id, fl.month_start, count(*) AS n FROM support_tickets t JOIN fl ON fl.flight_id = t.related_flight_id
  GROUP BY 1, 2
)
SELECT fb.route_id, fb.month_start, fb.n AS flown_bookings, coalesce(tk.n, 0) AS tickets,
  coalesce(tk.n, 0) / fb.n AS ticket_rate
FROM fb LEFT JOIN tk ON tk.route_id = fb.route_id AND tk.month_start = fb.month_start
