-- Strategic routes over 5 % of network capacity with a negative margin.
WITH t AS (
  SELECT route_id, count(*) AS flights_count, sum(pax_count)::BIGINT AS total_pax,
    sum(ask)::BIGINT AS ask, sum(rpk)::BIGINT AS rpk,
    sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS route_revenue_usd,
    sum(round(total_operating_cost_usd * 100)::BIGINT) / 100.0 AS route_cost_usd,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS route_margin_usd
  FROM fct_flights GROUP BY 1
), n AS (SELECT sum(ask) AS network_ask FROM t), e AS (
  SELECT t.*,
    CASE WHEN route_revenue_usd > 0 THEN route_margin_usd / route_revenue_usd END AS margin_pct,
    CASE WHEN n.network_ask > 0 THEN t.ask / n.network_ask END AS ask_share,
    CASE WHEN t.ask > 0 THEN t.rpk / t.ask ELSE 0.0 END AS load_factor
  FROM t CROSS JOIN n
)
SELECT e.route_id, r.route_label, r.origin_city, r.destination_city, r.route_type,
  e.flights_count, e.total_pax, e.route_revenue_usd, e.route_cost_usd, e.route_margin_usd,
  e.margin_pct, e.ask_share, e.load_factor,
  true AS cond_strategic_route_type, true AS cond_meaningful_capacity, true AS cond_unprofitable,
  true AS is_strategic_underperforming_route
FROM e LEFT JOIN dim_route r USING (route_id)
WHERE r.route_type IN ('International', 'Regional') AND e.ask_share > 0.05 AND e.margin_pct < 0
