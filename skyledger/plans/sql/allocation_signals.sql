-- The budget signals with ancillary attach rate and review NPS.
WITH b AS (
  SELECT round(100.0 * count(*) FILTER (WHERE has_any_ancillary) / count(*), 1) AS attach_rate_pct
  FROM fct_bookings WHERE booking_status IN ('Flown', 'Confirmed')
), r AS (
  SELECT round(100.0 * (count(*) FILTER (WHERE is_promoter) - count(*) FILTER (WHERE is_detractor)) / count(*), 1) AS nps_proxy
  FROM fct_reviews_sentiment
)
SELECT network_revenue_usd, network_margin_usd, network_flights, n_at_risk, ltv_at_risk_usd, n_upsell, ltv_upsell_usd,
  attach_rate_pct, arpu_ancillary, lounge_attach_pct, nps_proxy, n_underperforming_routes
FROM tool_budget_signals, b, r
