-- Monthly route profit and loss over the flight fact.
WITH g AS (
  SELECT route_id, date_trunc('month', flight_date)::DATE AS month_start,
    count(*) AS flights_count,
    count(*) FILTER (WHERE is_cancelled) AS cancelled_count,
    count(*) FILTER (WHERE is_delayed) AS delayed_count,
    count(*) FILTER (WHERE is_on_time) AS on_time_count,
    sum(pax_count)::BIGINT AS pax_count, sum(ask)::BIGINT AS ask, sum(rpk)::BIGINT AS rpk,
    sum(round(ticket_revenue_usd * 100)::BIGINT) / 100.0 AS ticket_revenue_usd,
    sum(round(ancillary_revenue_usd * 100)::BIGINT) / 100.0 AS ancillary_revenue_usd,
    sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS total_revenue_usd,
    sum(round(fuel_cost_usd * 100)::BIGINT) / 100.0 AS fuel_cost_usd,
    sum(round(crew_cost_usd * 100)::BIGINT) / 100.0 AS crew_cost_usd,
    sum(round(airport_fees_usd * 100)::BIGINT) / 100.0 AS airport_fees_usd,
    sum(round(nav_fees_usd * 100)::BIGINT) / 100.0 AS nav_fees_usd,
    sum(round(handling_cost_usd * 100)::BIGINT) / 100.0 AS handling_cost_usd,
    sum(round(total_operating_cost_usd * 100)::BIGINT) / 100.0 AS total_operating_cost_usd,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS margin_usd
  FROM fct_flights GROUP BY 1, 2
)
SELECT g.route_id, r.route_label, r.origin_city, r.destination_city, r.route_type, r.distance_km,
  g.month_start, strftime(g.month_start, '%Y-%m') AS year_month,
  g.flights_count, g.cancelled_count, g.delayed_count, g.on_time_count, g.pax_count,
  g.on_time_count / g.flights_count AS on_time_performance,
  g.cancelled_count / g.flights_count AS cancellation_rate,
  g.ask, g.rpk,
  CASE WHEN g.ask > 0 THEN g.rpk / g.ask ELSE 0.0 END AS load_factor,
  g.ticket_revenue_usd, g.ancillary_revenue_usd, g.total_revenue_usd,
  CASE WHEN g.rpk > 0 THEN g.total_revenue_usd / g.rpk END AS yield_usd_per_rpk,
  CASE WHEN g.ask > 0 THEN g.total_revenue_usd / g.ask END AS rask,
  g.fuel_cost_usd, g.crew_cost_usd, g.airport_fees_usd, g.nav_fees_usd, g.handling_cost_usd,
  g.total_operating_cost_usd,
  CASE WHEN g.ask > 0 THEN g.total_operating_cost_usd / g.ask END AS cask,
  g.margin_usd,
  CASE WHEN g.total_revenue_usd > 0 THEN g.margin_usd / g.total_revenue_usd END AS margin_pct
FROM g LEFT JOIN dim_route r USING (route_id)
