-- Revenue, volume and buyers per catalogue item from distinct purchase lines of known bookings.
SELECT item_type, item_id, item_name, count(*) AS lines, sum(quantity)::BIGINT AS quantity,
  sum(round(total_price_usd * 100)::BIGINT) / 100.0 AS revenue_usd, count(DISTINCT booking_id) AS bookings
FROM (SELECT DISTINCT * FROM ancillary_purchases)
WHERE booking_id IN (SELECT booking_id FROM current_bookings) GROUP BY 1, 2, 3
