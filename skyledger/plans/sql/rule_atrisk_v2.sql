-- Silver or Gold members earning miles on under half their bookings with revenue above the p75.
WITH p AS (SELECT quantile_cont(lifetime_revenue_usd, 0.75) AS p75_revenue FROM dim_customer)
SELECT d.customer_id, d.loyalty_tier, d.customer_segment, d.earn_events_per_booking,
  d.lifetime_revenue_usd, p.p75_revenue
FROM dim_customer d, p
WHERE d.loyalty_tier IN ('Silver', 'Gold') AND d.earn_events_per_booking < 0.5
  AND d.lifetime_revenue_usd > p.p75_revenue
