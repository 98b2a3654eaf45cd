-- Per-route totals, unweighted monthly means and margin from sums.
WITH g AS (
  SELECT route_id, route_label, route_type, origin_city, destination_city,
    sum(flights_count)::BIGINT AS flights, sum(pax_count)::BIGINT AS pax,
    avg(load_factor) AS lf, avg(on_time_performance) AS otp, avg(cancellation_rate) AS cr,
    sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS rev,
    sum(round(total_operating_cost_usd * 100)::BIGINT) / 100.0 AS cost,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS margin
  FROM route_pnl_monthly GROUP BY ALL
)
SELECT route_id, route_label, route_type, origin_city, destination_city, flights, pax,
  round(lf * 100, 1) AS avg_load_factor_pct, round(otp * 100, 1) AS avg_otp_pct,
  round(cr * 100, 1) AS avg_cancel_pct,
  round(rev, 0) AS total_revenue_usd, round(cost, 0) AS total_cost_usd, round(margin, 0) AS total_margin_usd,
  CASE WHEN rev <> 0 THEN round(margin / rev * 100, 1) END AS margin_pct
FROM g
