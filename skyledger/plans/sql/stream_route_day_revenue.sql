-- Passengers and revenue per route and flight day over current revenue bookings of known flights.
SELECT f.route_id, f.flight_date, count(*) AS pax,
  sum(round(b.ticket_price_usd * 100)::BIGINT) / 100.0 AS ticket_revenue_usd,
  sum(round(b.ancillary_revenue_usd * 100)::BIGINT) / 100.0 AS ancillary_revenue_usd
FROM current_bookings b JOIN flights f USING (flight_id)
WHERE b.booking_status IN ('Flown', 'Confirmed') GROUP BY 1, 2
