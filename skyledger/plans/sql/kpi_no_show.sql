-- No-show rate per route over current Flown and No Show bookings.
SELECT f.route_id,
  count(*) FILTER (WHERE b.booking_status = 'Flown') AS flown,
  count(*) FILTER (WHERE b.booking_status = 'No Show') AS no_shows,
  count(*) FILTER (WHERE b.booking_status = 'No Show') / count(*) AS no_show_rate
FROM current_bookings b LEFT JOIN flights f USING (flight_id)
WHERE b.booking_status IN ('Flown', 'No Show') GROUP BY 1
