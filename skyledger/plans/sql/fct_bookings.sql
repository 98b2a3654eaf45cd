-- Booking fact: current bookings with item-family spend, purchase flags and flight context.
WITH lines AS (
  SELECT booking_id,
    sum(CASE WHEN item_type = 'baggage' THEN round(total_price_usd * 100)::BIGINT ELSE 0 END) AS bag,
    sum(CASE WHEN item_type = 'seat' THEN round(total_price_usd * 100)::BIGINT ELSE 0 END) AS seat,
    sum(CASE WHEN item_type = 'meal' THEN round(total_price_usd * 100)::BIGINT ELSE 0 END) AS meal,
    sum(CASE WHEN item_type = 'lounge' THEN round(total_price_usd * 100)::BIGINT ELSE 0 END) AS lounge,
    sum(CASE WHEN item_type = 'priority' THEN round(total_price_usd * 100)::BIGINT ELSE 0 END) AS prio,
    sum(CASE WHEN item_type = 'upgrade' THEN round(total_price_usd * 100)::BIGINT ELSE 0 END) AS upg,
    count(*) AS n
  FROM (SELECT DISTINCT * FROM ancillary_purchases) GROUP BY 1
), ctx AS (
  SELECT f.flight_id, f.route_id, f.flight_date, f.flight_status,
    coalesce(f.flight_status = 'On Time', false) AS is_on_time,
    coalesce(f.flight_status = 'Delayed' AND f.delay_min > 15, false) AS is_delayed,
    coalesce(f.flight_status = 'Cancelled', false) AS is_cancelled
  FROM flights f LEFT JOIN disruption_log d USING (flight_id)
)
SELECT b.booking_id, b.customer_id, b.flight_id, c.route_id, c.flight_date, b.booking_date,
  b.fare_class, b.fare_family, b.booking_channel, b.booking_status, b.ticket_price_usd,
  b.ancillary_revenue_usd,
  (round(b.ticket_price_usd * 100)::BIGINT + round(b.ancillary_revenue_usd * 100)::BIGINT) / 100.0 AS total_booking_revenue_usd,
  coalesce(l.bag, 0) / 100.0 AS anc_baggage_usd, coalesce(l.seat, 0) / 100.0 AS anc_seat_usd,
  coalesce(l.meal, 0) / 100.0 AS anc_meal_usd, coalesce(l.lounge, 0) / 100.0 AS anc_lounge_usd,
  coalesce(l.prio, 0) / 100.0 AS anc_priority_usd, coalesce(l.upg, 0) / 100.0 AS anc_upgrade_usd,
  coalesce(l.n, 0)::BIGINT AS anc_item_count,
  coalesce(l.lounge, 0) > 0 AS bought_lounge, coalesce(l.upg, 0) > 0 AS bought_upgrade,
  coalesce(l.meal, 0) > 0 AS bought_meal, coalesce(l.seat, 0) > 0 AS bought_seat_selection,
  coalesce(b.ancillary_revenue_usd > 0, false) AS has_any_ancillary,
  c.flight_status, c.is_on_time, c.is_delayed, c.is_cancelled
FROM current_bookings b LEFT JOIN lines l USING (booking_id) LEFT JOIN ctx c USING (flight_id)
