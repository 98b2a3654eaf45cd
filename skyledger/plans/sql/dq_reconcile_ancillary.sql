-- Bookings whose ancillary revenue differs from the sum of their distinct purchase lines.
WITH l AS (
  SELECT booking_id, sum(round(total_price_usd * 100)::BIGINT) AS lc
  FROM (SELECT DISTINCT * FROM ancillary_purchases) GROUP BY 1
)
SELECT coalesce(b.booking_id, l.booking_id) AS booking_id, b.ancillary_revenue_usd AS booking_ancillary_usd,
  coalesce(l.lc, 0) / 100.0 AS lines_total_usd,
  (coalesce(round(b.ancillary_revenue_usd * 100)::BIGINT, 0) - coalesce(l.lc, 0)) / 100.0 AS diff_usd
FROM current_bookings b FULL JOIN l ON b.booking_id = l.booking_id
WHERE abs((coalesce(round(b.ancillary_revenue_usd * 100)::BIGINT, 0) - coalesce(l.lc, 0)) / 100.0) > 0.005
