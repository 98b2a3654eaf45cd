-- Flight metrics per route, aircraft type and quarter.
WITH m AS (
  SELECT route_id, aircraft_type, date_trunc('quarter', flight_date)::DATE AS period_start,
    sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS total_revenue_usd,
    sum(round(total_operating_cost_usd * 100)::BIGINT) / 100.0 AS total_operating_cost_usd,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS margin_usd,
    sum(ask)::BIGINT AS ask, sum(rpk)::BIGINT AS rpk, count(*) AS flights_count,
    count(*) FILTER (WHERE is_on_time) AS on_time_flights, count(*) FILTER (WHERE is_cancelled) AS cancelled_flights
  FROM fct_flights GROUP BY ALL
)
SELECT *,
  CASE WHEN total_revenue_usd <> 0 THEN margin_usd / total_revenue_usd END AS route_margin_pct,
  CASE WHEN ask <> 0 THEN rpk / ask END AS load_factor,
  CASE WHEN ask <> 0 THEN total_revenue_usd / ask END AS rask,
  CASE WHEN ask <> 0 THEN total_operating_cost_usd / ask END AS cask,
  on_time_flights / flights_count AS on_time_performance,
  cancelled_flights / flights_count AS cancellation_rate
FROM m
