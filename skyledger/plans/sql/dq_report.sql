-- Every quality check item with its failure count and status.
WITH items(check_type, table_name, column_name) AS (VALUES
  ('not_null', 'airports', 'airport_code'), ('not_null', 'routes', 'route_id'),
  ('not_null', 'aircraft_fleet', 'aircraft_type'), ('not_null', 'fuel_prices_monthly', 'year_month'),
  ('not_null', 'customers', 'customer_id'), ('not_null', 'flights', 'flight_id'),
  ('not_null', 'bookings', 'booking_id'), ('not_null', 'ancillary_purchases', 'ancillary_purchase_id'),
  ('not_null', 'loyalty_transactions', 'loyalty_txn_id'), ('not_null', 'disruption_log', 'disruption_id'),
  ('not_null', 'support_tickets', 'ticket_id'), ('not_null', 'customer_reviews', 'review_id'),
  ('not_null', 'customer_reviews', 'rating'),
  ('unique', 'airports', 'airport_code'), ('unique', 'routes', 'route_id'),
  ('unique', 'aircraft_fleet', 'aircraft_type'), ('unique', 'fuel_prices_monthly', 'year_month'),
  ('unique', 'customers', 'customer_id'), ('unique', 'flights', 'flight_id'),
  ('unique', 'ancillary_purchases', 'ancillary_purchase_id'), ('unique', 'loyalty_transactions', 'loyalty_txn_id'),
  ('unique', 'disruption_log', 'disruption_id'), ('unique', 'support_tickets', 'ticket_id'),
  ('unique', 'customer_reviews', 'review_id'), ('unique', 'disruption_log', 'flight_id'),
  ('unique', 'bookings', 'booking_id'),
  ('accepted_values', 'routes', 'route_type'), ('accepted_values', 'customers', 'customer_segment'),
  ('accepted_values', 'customers', 'loyalty_tier'), ('accepted_values', 'flights', 'flight_status'),
  ('accepted_values', 'bookings', 'fare_class'), ('accepted_values', 'bookings', 'booking_status'),
  ('accepted_values', 'loyalty_transactions', 'txn_type'), ('accepted_values', 'disruption_log', 'root_cause'),
  ('accepted_values', 'customer_reviews', 'rating'),
  ('relationships', 'routes', 'origin_airport_code'), ('relationships', 'routes', 'destination_airport_code'),
  ('relationships', 'bookings', 'customer_id'), ('relationships', 'loyalty_transactions', 'customer_id'),
  ('relationships', 'support_tickets', 'customer_id'), ('relationships', 'bookings', 'flight_id'),
  ('relationships', 'disruption_log', 'flight_id'), ('relationships', 'ancillary_purchases', 'booking_id'),
  ('relationships', 'customer_reviews', 'booking_id'),
  ('expression', 'fct_flights', 'pax_le_seats'), ('expression', 'fct_flights', 'load_factor_0_1'),
  ('expression', 'bookings', 'ticket_nonneg'), ('expression', 'bookings', 'ancillary_nonneg'),
  ('expression', 'ancillary_purchases', 'line_price_nonneg'),
  ('reconcile', 'bookings', 'ancillary_revenue_usd')
), failures AS (
  SELECT 'not_null' AS check_type, table_name, column_name, count(*) AS n FROM dq_not_null GROUP BY 2, 3
  UNION ALL SELECT 'unique', table_name, column_name, count(*) FROM dq_unique GROUP BY 2, 3
  UNION ALL SELECT 'accepted_values', table_name, column_name, count(*) FROM dq_accepted_values GROUP BY 2, 3
  UNION ALL SELECT 'relationships', table_name, column_name, count(*) FROM dq_relationships GROUP BY 2, 3
  UNION ALL SELECT 'expression', CASE WHEN check_name IN ('pax_le_seats', 'load_factor_0_1') THEN 'fct_flights'
    WHEN check_name = 'line_price_nonneg' THEN 'ancillary_purchases' ELSE 'bookings' END, check_name, count(*)
    FROM dq_expression GROUP BY 2, 3
  UNION ALL SELECT 'reconcile', 'bookings', 'ancillary_revenue_usd', count(*) FROM dq_reconcile_ancillary
)
SELECT i.check_type, i.table_name, i.column_name, coalesce(f.n, 0)::BIGINT AS failures,
  CASE WHEN coalesce(f.n, 0) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM items i LEFT JOIN failures f USING (check_type, table_name, column_name)
