-- The ten at-risk customers with the largest lifetime revenue, with an engagement signal.
WITH r AS (SELECT * FROM rule_atrisk_customer),
t AS (SELECT sum(round(lifetime_revenue_usd * 100)::BIGINT) / 100.0 AS matched_ltv_usd FROM r)
SELECT customer_id, customer_segment, loyalty_tier, round(lifetime_revenue_usd, 0) AS ltv_usd, total_bookings,
  earn_event_count, round(earn_events_per_booking, 2) AS engagement, round(cohort_median_engagement, 2) AS cohort_median,
  high_severity_tickets,
  CASE WHEN earn_events_per_booking = 0 THEN 'no loyalty activity'
       WHEN earn_events_per_booking < cohort_median_engagement / 2 THEN 'very low engagement'
       ELSE 'below peer median' END AS signal,
  t.matched_ltv_usd
FROM (SELECT * FROM r ORDER BY lifetime_revenue_usd DESC, customer_id LIMIT 10), t
