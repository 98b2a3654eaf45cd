-- Network headline figures over all route-months.
WITH g AS (
  SELECT sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS rev,
    sum(round(total_operating_cost_usd * 100)::BIGINT) / 100.0 AS cost,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS margin,
    avg(load_factor) AS lf, avg(on_time_performance) AS otp,
    sum(flights_count)::BIGINT AS total_flights, sum(pax_count)::BIGINT AS total_pax
  FROM route_pnl_monthly
)
SELECT trunc(rev)::BIGINT AS total_revenue, trunc(cost)::BIGINT AS total_cost, trunc(margin)::BIGINT AS total_margin,
  CASE WHEN rev <> 0 THEN round(margin / rev * 100, 1) ELSE 0.0 END AS margin_pct,
  round(lf * 100, 1) AS avg_load_factor, round(otp * 100, 1) AS avg_otp, total_flights, total_pax
FROM g
