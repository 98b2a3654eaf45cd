-- Economy-only customers above the p60 revenue attaching extras to under half their bookings.
WITH p AS (SELECT quantile_cont(lifetime_revenue_usd, 0.6) AS p60_revenue FROM dim_customer)
SELECT d.customer_id, d.total_bookings, d.lifetime_revenue_usd, d.personal_ancillary_attach_rate, p.p60_revenue
FROM dim_customer d, p
WHERE d.total_bookings > 0 AND d.bookings_economy = d.total_bookings
  AND d.lifetime_revenue_usd > p.p60_revenue AND d.personal_ancillary_attach_rate < 0.5
