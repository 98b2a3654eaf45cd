-- Rows whose enumerated column holds a value outside its allowed list.
SELECT 'routes' AS table_name, 'route_type' AS column_name, route_id AS row_key, route_type AS value FROM routes
  WHERE route_type NOT IN ('Domestic', 'Regional', 'International')
UNION ALL SELECT 'customers', 'customer_segment', customer_id, customer_segment FROM customers
  WHERE customer_segment NOT IN ('Budget', 'Standard', 'Business', 'Premium')
UNION ALL SELECT 'customers', 'loyalty_tier', customer_id, loyalty_tier FROM customers
  WHERE loyalty_tier NOT IN ('Explorer', 'Silver', 'Gold', 'None')
UNION ALL SELECT 'flights', 'flight_status', flight_id, flight_status FROM flights
  WHERE flight_status NOT IN ('On Time', 'Delayed', 'Cancelled')
UNION ALL SELECT 'bookings', 'fare_class', booking_id, fare_class FROM bookings
  WHERE fare_class NOT IN ('Economy', 'Premium Economy', 'Business')
UNION ALL SELECT 'bookings', 'booking_status', booking_id, booking_status FROM bookings
  WHERE booking_status NOT IN ('Confirmed', 'Flown', 'Cancelled', 'No Show', 'Changed')
UNION ALL SELECT 'loyalty_transactions', 'txn_type', loyalty_txn_id, txn_type FROM loyalty_transactions
  WHERE txn_type NOT IN ('Earn', 'Redeem')
UNION ALL SELECT 'disruption_log', 'root_cause', disruption_id, root_cause FROM disruption_log
  WHERE root_cause NOT IN ('Weather', 'Technical', 'Crew', 'ATC', 'Ground_Handling', 'Other')
UNION ALL SELECT 'customer_reviews', 'rating', review_id, rating::VARCHAR FROM customer_reviews
  WHERE rating NOT IN (1, 2, 3, 4, 5)
