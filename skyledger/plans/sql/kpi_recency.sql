-- Days since each customer's last revenue booking, as of the last flight date.
SELECT d.customer_id, d.last_booking_date,
  date_diff('day', d.last_booking_date, (SELECT max(flight_date) FROM flights))::INTEGER AS days_since_last_booking
FROM dim_customer d WHERE d.last_booking_date IS NOT NULL
