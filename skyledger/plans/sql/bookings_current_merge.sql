-- The booking feed merged to one current row per booking.
SELECT * FROM current_bookings
