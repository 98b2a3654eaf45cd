-- Latest version of every booking (rows equal in booking_id and updated_at are copies).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn
  FROM bookings
) WHERE rn = 1
