-- The twenty upsell-ready customers with the highest lifetime revenue.
SELECT customer_id, customer_segment, loyalty_tier, total_bookings, round(lifetime_revenue_usd, 0) AS ltv_usd,
  round(personal_ancillary_attach_rate * 100, 1) AS attach_pct, round(p25_attach_economy * 100, 1) AS p25_threshold_pct
FROM rule_upsell_ready ORDER BY ltv_usd DESC, customer_id LIMIT 20
