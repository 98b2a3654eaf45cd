-- Rows whose required column is NULL.
SELECT 'airports' AS table_name, 'airport_code' AS column_name, NULL::VARCHAR AS row_key FROM airports WHERE airport_code IS NULL
UNION ALL SELECT 'routes', 'route_id', NULL FROM routes WHERE route_id IS NULL
UNION ALL SELECT 'aircraft_fleet', 'aircraft_type', NULL FROM aircraft_fleet WHERE aircraft_type IS NULL
UNION ALL SELECT 'fuel_prices_monthly', 'year_month', NULL FROM fuel_prices_monthly WHERE year_month IS NULL
UNION ALL SELECT 'customers', 'customer_id', NULL FROM customers WHERE customer_id IS NULL
UNION ALL SELECT 'flights', 'flight_id', NULL FROM flights WHERE flight_id IS NULL
UNION ALL SELECT 'bookings', 'booking_id', NULL FROM bookings WHERE booking_id IS NULL
UNION ALL SELECT 'ancillary_purchases', 'ancillary_purchase_id', NULL FROM ancillary_purchases WHERE ancillary_purchase_id IS NULL
UNION ALL SELECT 'loyalty_transactions', 'loyalty_txn_id', NULL FROM loyalty_transactions WHERE loyalty_txn_id IS NULL
UNION ALL SELECT 'disruption_log', 'disruption_id', NULL FROM disruption_log WHERE disruption_id IS NULL
UNION ALL SELECT 'support_tickets', 'ticket_id', NULL FROM support_tickets WHERE ticket_id IS NULL
UNION ALL SELECT 'customer_reviews', 'review_id', NULL FROM customer_reviews WHERE review_id IS NULL
UNION ALL SELECT 'customer_reviews', 'rating', review_id FROM customer_reviews WHERE rating IS NULL
