-- Route roll-up of the monthly P&L without filters.
WITH g AS (
  SELECT route_id, route_label, route_type, sum(flights_count)::BIGINT AS flights, sum(pax_count)::BIGINT AS pax,
    sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS rev,
    sum(round(total_operating_cost_usd * 100)::BIGINT) / 100.0 AS cost,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS margin,
    avg(load_factor) AS lf, avg(on_time_performance) AS otp, avg(rask) AS rask, avg(cask) AS cask
  FROM route_pnl_monthly GROUP BY ALL
)
SELECT route_id, route_label, route_type, flights, pax, round(rev, 0) AS revenue_usd, round(cost, 0) AS cost_usd,
  round(margin, 0) AS margin_usd, CASE WHEN rev <> 0 THEN round(margin / rev * 100, 1) END AS margin_pct,
  round(lf * 100, 1) AS load_factor_pct, round(otp * 100, 1) AS otp_pct, round(rask, 4) AS rask, round(cask, 4) AS cask
FROM g
