-- Rows breaking business invariants on flights, current bookings and purchase lines.
SELECT 'pax_le_seats' AS check_name, flight_id AS row_key FROM fct_flights WHERE NOT (pax_count <= seat_capacity)
UNION ALL SELECT 'load_factor_0_1', flight_id FROM fct_flights WHERE NOT (load_factor >= 0 AND load_factor <= 1)
UNION ALL SELECT 'ticket_nonneg', booking_id FROM current_bookings WHERE NOT (ticket_price_usd >= 0)
UNION ALL SELECT 'ancillary_nonneg', booking_id FROM current_bookings WHERE NOT (ancillary_revenue_usd >= 0)
UNION ALL SELECT 'line_price_nonneg', ancillary_purchase_id FROM ancillary_purchases WHERE NOT (unit_price_usd >= 0)
