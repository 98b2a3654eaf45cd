-- Rows read and rows kept after exact repeats are removed, per source.
SELECT 'airports' AS source_table, count(*) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM airports)) AS rows_written FROM airports
UNION ALL SELECT 'routes', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)) FROM routes
UNION ALL SELECT 'aircraft_fleet', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM aircraft_fleet)) FROM aircraft_fleet
UNION ALL SELECT 'fuel_prices_monthly', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM fuel_prices_monthly)) FROM fuel_prices_monthly
UNION ALL SELECT 'customers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) FROM customers
UNION ALL SELECT 'flights', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM flights)) FROM flights
UNION ALL SELECT 'bookings', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM bookings)) FROM bookings
UNION ALL SELECT 'ancillary_purchases', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM ancillary_purchases)) FROM ancillary_purchases
UNION ALL SELECT 'loyalty_transactions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM loyalty_transactions)) FROM loyalty_transactions
UNION ALL SELECT 'disruption_log', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM disruption_log)) FROM disruption_log
UNION ALL SELECT 'support_tickets', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets)) FROM support_tickets
UNION ALL SELECT 'customer_reviews', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_reviews)) FROM customer_reviews
