-- Route-month P&L for display.
SELECT route_id, route_label, route_type, origin_city, destination_city, distance_km, year_month,
  flights_count, cancelled_count, delayed_count, on_time_count, pax_count,
  round(load_factor * 100, 1) AS load_factor_pct, round(on_time_performance * 100, 1) AS otp_pct,
  round(cancellation_rate * 100, 1) AS cancellation_pct,
  round(total_revenue_usd, 0) AS revenue_usd, round(total_operating_cost_usd, 0) AS cost_usd,
  round(margin_usd, 0) AS margin_usd, round(margin_pct * 100, 1) AS margin_pct,
  round(rask, 4) AS rask, round(cask, 4) AS cask, round(yield_usd_per_rpk, 4) AS yield_usd_per_rpk
FROM route_pnl_monthly
