-- Booking metrics and ratios per fare class.
SELECT fare_class, count(*) AS bookings_count,
  count(*) FILTER (WHERE has_any_ancillary) AS bookings_with_ancillary,
  sum(round(ancillary_revenue_usd * 100)::BIGINT) / 100.0 AS ancillary_revenue_usd,
  count(*) FILTER (WHERE has_any_ancillary) / count(*) AS ancillary_attach_rate,
  sum(round(ancillary_revenue_usd * 100)::BIGINT) / 100.0 / count(*) AS arpu_ancillary_usd
FROM fct_bookings GROUP BY 1
