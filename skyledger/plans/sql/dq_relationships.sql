-- Child rows whose non-NULL foreign key names no parent row.
SELECT 'routes' AS table_name, 'origin_airport_code' AS column_name, route_id AS row_key, origin_airport_code AS value
  FROM routes WHERE origin_airport_code IS NOT NULL AND origin_airport_code NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
UNION ALL SELECT 'routes', 'destination_airport_code', route_id, destination_airport_code
  FROM routes WHERE destination_airport_code IS NOT NULL AND destination_airport_code NOT IN (SELECT airport_code FROM airports WHERE airport_code IS NOT NULL)
UNION ALL SELECT 'bookings', 'customer_id', booking_id, customer_id
  FROM bookings WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'loyalty_transactions', 'customer_id', loyalty_txn_id, customer_id
  FROM loyalty_transactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'support_tickets', 'customer_id', ticket_id, customer_id
  FROM support_tickets WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'bookings', 'flight_id', booking_id, flight_id
  FROM bookings WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL)
UNION ALL SELECT 'disruption_log', 'flight_id', disruption_id, flight_id
  FROM disruption_log WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL)
UNION ALL SELECT 'ancillary_purchases', 'booking_id', ancillary_purchase_id, booking_id
  FROM ancillary_purchases WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)
UNION ALL SELECT 'customer_reviews', 'booking_id', review_id, booking_id
  FROM customer_reviews WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)
