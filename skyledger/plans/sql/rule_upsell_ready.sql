-- Economy-dominant customers above the cohort p60 revenue with attach rate below its p25.
WITH d AS (
  SELECT *, bookings_business + bookings_premium_eco AS bookings_above_economy
  FROM dim_customer
), th AS (
  SELECT quantile_cont(lifetime_revenue_usd, 0.6) AS p60_revenue_all,
         quantile_cont(personal_ancillary_attach_rate, 0.25) AS p25_attach_economy
  FROM d WHERE bookings_economy > bookings_above_economy AND personal_ancillary_attach_rate IS NOT NULL
)
SELECT d.customer_id, d.customer_segment, d.loyalty_tier, d.country, d.total_bookings,
  d.bookings_economy, d.bookings_above_economy, d.lifetime_revenue_usd,
  d.lifetime_ancillary_revenue_usd, d.personal_ancillary_attach_rate,
  th.p60_revenue_all, th.p25_attach_economy,
  true AS cond_economy_dominant, true AS cond_above_p60_revenue, true AS cond_low_attach_vs_peers,
  true AS is_upsell_ready_segment
FROM d CROSS JOIN th
WHERE d.bookings_economy > d.bookings_above_economy
  AND d.lifetime_revenue_usd > th.p60_revenue_all
  AND coalesce(d.personal_ancillary_attach_rate, 0) < th.p25_attach_economy
