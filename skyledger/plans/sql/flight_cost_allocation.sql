-- Per-flight cost lines in exact integer cents, rounded half away from zero.
SELECT flight_id,
  fuel_c / 100.0 AS fuel_cost_usd,
  crew_c / 100.0 AS crew_cost_usd,
  airport_c / 100.0 AS airport_fees_usd,
  nav_c / 100.0 AS nav_fees_usd,
  handling_c / 100.0 AS handling_cost_usd,
  (fuel_c + crew_c + airport_c + nav_c + handling_c) / 100.0 AS total_operating_cost_usd
FROM (
  SELECT f.flight_id,
    (2 * (r.block_time_min::HUGEINT * a.fuel_burn_kg_per_hour * round(p.jet_fuel_usd_per_kg * 1000000)::HUGEINT) + 600000) // 1200000 AS fuel_c,
    (2 * (r.block_time_min::HUGEINT * a.crew_cost_per_hour_usd * 100) + 60) // 120 AS crew_c,
    CASE r.route_type WHEN 'Domestic' THEN 45000 WHEN 'Regional' THEN 120000 WHEN 'International' THEN 500000 END AS airport_c,
    (2 * (15 * r.distance_km::HUGEINT * f.seat_capacity) + 100) // 200 AS nav_c,
    250 * f.seat_capacity::HUGEINT AS handling_c
  FROM flights f
  LEFT JOIN routes r USING (route_id)
  LEFT JOIN aircraft_fleet a USING (aircraft_type)
  LEFT JOIN fuel_prices_monthly p ON p.year_month = strftime(f.flight_date, '%Y-%m')
)
