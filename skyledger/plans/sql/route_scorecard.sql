-- One scorecard row per route from the route-level metrics and KPIs.
WITH fl AS (SELECT route_id, count(*) AS flights FROM flights GROUP BY 1)
SELECT d.route_id, d.route_label, d.route_type, coalesce(fl.flights, 0) AS flights,
  m.route_margin_pct AS margin_pct, m.load_factor, o.otp15, m.nps_proxy * 100 AS nps_proxy,
  n.no_show_rate, p.premium_share, l.revenue_loss_usd
FROM dim_route d
LEFT JOIN fl USING (route_id)
LEFT JOIN metrics_by_route m USING (route_id)
LEFT JOIN kpi_otp15 o USING (route_id)
LEFT JOIN kpi_no_show n USING (route_id)
LEFT JOIN kpi_premium_share p USING (route_id)
LEFT JOIN kpi_disruption_loss l USING (route_id)
