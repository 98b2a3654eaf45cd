-- Silver or Gold members inactive over 120 days (as of the last flight date) with revenue above the p75.
WITH a AS (SELECT max(flight_date) AS as_of FROM flights),
p AS (SELECT quantile_cont(lifetime_revenue_usd, 0.75) AS p75_revenue FROM dim_customer)
SELECT d.customer_id, d.loyalty_tier, d.customer_segment,
  date_diff('day', d.last_booking_date, a.as_of)::INTEGER AS days_since_last_booking,
  d.lifetime_revenue_usd, p.p75_revenue
FROM dim_customer d, a, p
WHERE d.loyalty_tier IN ('Silver', 'Gold') AND date_diff('day', d.last_booking_date, a.as_of) > 120
  AND d.lifetime_revenue_usd > p.p75_revenue
