-- High-value premium-tier customers lagging their cohort's engagement median with revenue above its p60.
WITH th AS (
  SELECT quantile_cont(earn_events_per_booking, 0.5) AS cohort_median_engagement,
         quantile_cont(lifetime_revenue_usd, 0.6) AS cohort_p60_revenue
  FROM dim_customer
  WHERE is_high_value_segment AND is_premium_loyalty AND earn_events_per_booking IS NOT NULL
)
SELECT d.customer_id, d.customer_segment, d.loyalty_tier, d.country, d.total_bookings,
  d.lifetime_revenue_usd, d.earn_event_count, d.earn_events_per_booking,
  d.last_loyalty_activity_date, d.high_severity_tickets,
  th.cohort_median_engagement, th.cohort_p60_revenue,
  true AS cond_high_value_segment, true AS cond_premium_loyalty,
  true AS cond_below_median_engagement, true AS cond_above_p60_revenue,
  true AS is_highvalue_atrisk_customer
FROM dim_customer d CROSS JOIN th
WHERE d.is_high_value_segment AND d.is_premium_loyalty
  AND coalesce(d.earn_events_per_booking, 0) < th.cohort_median_engagement
  AND d.lifetime_revenue_usd > th.cohort_p60_revenue
