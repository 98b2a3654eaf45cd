-- Ancillary spend per booking and upgrade attach by customer segment.
SELECT c.customer_segment, count(*) AS bookings,
  round(sum(round(b.ancillary_revenue_usd * 100)::BIGINT) / 100.0 / count(*), 2) AS arpu_ancillary,
  round(sum(round(b.anc_lounge_usd * 100)::BIGINT) / 100.0 / count(*), 2) AS avg_lounge,
  round(sum(round(b.anc_upgrade_usd * 100)::BIGINT) / 100.0 / count(*), 2) AS avg_upgrade,
  round(sum(round(b.anc_meal_usd * 100)::BIGINT) / 100.0 / count(*), 2) AS avg_meal,
  round(count(*) FILTER (WHERE b.bought_upgrade) * 100.0 / count(*), 1) AS upgrade_attach_pct
FROM fct_bookings b JOIN dim_customer c USING (customer_id)
WHERE b.booking_status IN ('Flown', 'Confirmed') GROUP BY 1
