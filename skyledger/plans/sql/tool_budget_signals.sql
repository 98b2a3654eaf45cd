-- One row of budget-allocation signals.
WITH p AS (
  SELECT sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS network_revenue_usd,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS network_margin_usd, sum(flights_count)::BIGINT AS network_flights
  FROM route_pnl_monthly
), a AS (
  SELECT count(*) AS n_at_risk, coalesce(round(sum(round(lifetime_revenue_usd * 100)::BIGINT) / 100.0, 0), 0) AS ltv_at_risk_usd
  FROM rule_atrisk_customer
), u AS (
  SELECT count(*) AS n_upsell, coalesce(round(sum(round(lifetime_revenue_usd * 100)::BIGINT) / 100.0, 0), 0) AS ltv_upsell_usd
  FROM rule_upsell_ready
), b AS (
  SELECT round(sum(round(ancillary_revenue_usd * 100)::BIGINT) / 100.0 / count(*), 2) AS arpu_ancillary,
    round(count(*) FILTER (WHERE bought_lounge) * 100.0 / count(*), 1) AS lounge_attach_pct
  FROM fct_bookings WHERE booking_status IN ('Flown', 'Confirmed')
), w AS (SELECT count(*) AS n_underperforming_routes FROM rule_underperforming_route)
SELECT p.*, a.n_at_risk, a.ltv_at_risk_usd, u.n_upsell, u.ltv_upsell_usd, b.arpu_ancillary, b.lounge_attach_pct,
  w.n_underperforming_routes
FROM p, a, u, b, w
