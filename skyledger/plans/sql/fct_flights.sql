-- Flight fact: one row per flight and disruption row.
WITH rev AS (
  SELECT flight_id,
    sum(round(ticket_price_usd * 100)::BIGINT) AS tc,
    sum(round(ancillary_revenue_usd * 100)::BIGINT) AS ac,
    count(*) AS pax,
    count(*) FILTER (WHERE ancillary_revenue_usd > 0) AS pax_anc
  FROM current_bookings WHERE booking_status IN ('Flown', 'Confirmed')
  GROUP BY flight_id
), base AS (
  SELECT f.*, r.distance_km,
    coalesce(rev.tc, 0) AS tc, coalesce(rev.ac, 0) AS ac,
    coalesce(rev.pax, 0)::BIGINT AS pax_count, coalesce(rev.pax_anc, 0)::BIGINT AS pax_with_ancillary,
    c.fuel_cost_usd, c.crew_cost_usd, c.airport_fees_usd, c.nav_fees_usd, c.handling_cost_usd,
    c.total_operating_cost_usd
  FROM flights f
  LEFT JOIN routes r USING (route_id)
  LEFT JOIN flight_cost_allocation c USING (flight_id)
  LEFT JOIN rev USING (flight_id)
)
SELECT b.flight_id, b.flight_number, b.route_id, b.aircraft_type, b.flight_date, b.seat_capacity,
  b.flight_status, b.delay_min,
  coalesce(b.flight_status = 'On Time', false) AS is_on_time,
  coalesce(b.flight_status = 'Delayed' AND b.delay_min > 15, false) AS is_delayed,
  coalesce(b.flight_status = 'Cancelled', false) AS is_cancelled,
  d.root_cause AS disruption_root_cause, d.sub_cause AS disruption_sub_cause,
  b.pax_count, b.pax_with_ancillary,
  (b.seat_capacity::BIGINT * b.distance_km) AS ask,
  (b.pax_count * b.distance_km)::BIGINT AS rpk,
  CASE WHEN b.seat_capacity::BIGINT * b.distance_km > 0
       THEN (b.pax_count * b.distance_km)::DOUBLE / (b.seat_capacity::BIGINT * b.distance_km) ELSE 0.0 END AS load_factor,
  b.tc / 100.0 AS ticket_revenue_usd, b.ac / 100.0 AS ancillary_revenue_usd, (b.tc + b.ac) / 100.0 AS total_revenue_usd,
  b.fuel_cost_usd, b.crew_cost_usd, b.airport_fees_usd, b.nav_fees_usd, b.handling_cost_usd, b.total_operating_cost_usd,
  (b.tc + b.ac - round(b.total_operating_cost_usd * 100)::BIGINT) / 100.0 AS margin_usd,
  CASE WHEN b.tc + b.ac > 0 THEN ((b.tc + b.ac - round(b.total_operating_cost_usd * 100)::BIGINT) / 100.0) / ((b.tc + b.ac) / 100.0) END AS margin_pct,
  CASE WHEN b.seat_capacity::BIGINT * b.distance_km > 0 THEN ((b.tc + b.ac) / 100.0) / (b.seat_capacity::BIGINT * b.distance_km) END AS rask,
  CASE WHEN b.seat_capacity::BIGINT * b.distance_km > 0 THEN b.total_operating_cost_usd / (b.seat_capacity::BIGINT * b.distance_km) END AS cask
FROM base b LEFT JOIN disruption_log d USING (flight_id)
