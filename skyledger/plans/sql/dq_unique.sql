-- Values held by two or more rows of a column that must be unique.
WITH v AS (
  SELECT 'airports' AS table_name, 'airport_code' AS column_name, airport_code::VARCHAR AS value FROM airports
  UNION ALL SELECT 'routes', 'route_id', route_id FROM routes
  UNION ALL SELECT 'aircraft_fleet', 'aircraft_type', aircraft_type FROM aircraft_fleet
  UNION ALL SELECT 'fuel_prices_monthly', 'year_month', year_month FROM fuel_prices_monthly
  UNION ALL SELECT 'customers', 'customer_id', customer_id FROM customers
  UNION ALL SELECT 'flights', 'flight_id', flight_id FROM flights
  UNION ALL SELECT 'ancillary_purchases', 'ancillary_purchase_id', ancillary_purchase_id FROM ancillary_purchases
  UNION ALL SELECT 'loyalty_transactions', 'loyalty_txn_id', loyalty_txn_id FROM loyalty_transactions
  UNION ALL SELECT 'disruption_log', 'disruption_id', disruption_id FROM disruption_log
  UNION ALL SELECT 'support_tickets', 'ticket_id', ticket_id FROM support_tickets
  UNION ALL SELECT 'customer_reviews', 'review_id', review_id FROM customer_reviews
  UNION ALL SELECT 'disruption_log', 'flight_id', flight_id FROM disruption_log
  UNION ALL SELECT 'bookings', 'booking_id', booking_id FROM current_bookings
)
SELECT table_name, column_name, value, count(*) AS n_rows FROM v WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
