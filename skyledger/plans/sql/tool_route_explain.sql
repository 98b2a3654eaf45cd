-- Full-period P&L roll-up of every route with fuel and airport costs and the unit spread.
WITH g AS (
  SELECT route_id, route_label, route_type, distance_km,
    sum(flights_count)::BIGINT AS flights, sum(pax_count)::BIGINT AS pax,
    sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS rev,
    sum(round(total_operating_cost_usd * 100)::BIGINT) / 100.0 AS cost,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS margin,
    sum(round(fuel_cost_usd * 100)::BIGINT) / 100.0 AS fuel,
    sum(round(airport_fees_usd * 100)::BIGINT) / 100.0 AS airport,
    avg(load_factor) AS lf, avg(on_time_performance) AS otp, avg(cancellation_rate) AS cr,
    avg(rask) AS rask, avg(cask) AS cask
  FROM route_pnl_monthly GROUP BY ALL
)
SELECT route_id, route_label, route_type, distance_km, flights, pax,
  round(rev, 0) AS revenue_usd, round(cost, 0) AS cost_usd, round(margin, 0) AS margin_usd,
  CASE WHEN rev <> 0 THEN round(margin / rev * 100, 1) END AS margin_pct,
  round(lf * 100, 1) AS lf_pct, round(otp * 100, 1) AS otp_pct, round(cr * 100, 1) AS cancel_pct,
  round(fuel, 0) AS fuel_usd, round(airport, 0) AS airport_usd,
  round(rask, 4) AS rask, round(cask, 4) AS cask, round(rask, 4) - round(cask, 4) AS unit_spread
FROM g
