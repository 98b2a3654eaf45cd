-- Customer counts and means by segment and loyalty tier.
SELECT customer_segment, loyalty_tier, count(*) AS n_customers,
  round(sum(round(lifetime_revenue_usd * 100)::BIGINT) / 100.0 / count(*), 0) AS avg_ltv,
  round(avg(total_bookings), 1) AS avg_bookings,
  round(avg(earn_events_per_booking), 2) AS avg_engagement,
  count(*) FILTER (WHERE has_loyalty_activity) AS n_loyalty_active
FROM dim_customer GROUP BY 1, 2
