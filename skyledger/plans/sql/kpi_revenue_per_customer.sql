-- Revenue per booking customer by segment.
SELECT customer_segment, count(*) AS customers,
  sum(round(lifetime_revenue_usd * 100)::BIGINT) / 100.0 AS revenue_usd,
  sum(round(lifetime_revenue_usd * 100)::BIGINT) / 100.0 / count(*) AS revenue_per_customer
FROM dim_customer WHERE total_bookings > 0 GROUP BY 1
