-- Share of customers with two or more revenue bookings, per segment and overall.
SELECT customer_segment, count(*) AS customers, count(*) FILTER (WHERE total_bookings >= 2) AS repeat_customers,
  count(*) FILTER (WHERE total_bookings >= 2) / count(*) AS repeat_rate
FROM dim_customer GROUP BY 1
UNION ALL
SELECT 'ALL', count(*), count(*) FILTER (WHERE total_bookings >= 2), count(*) FILTER (WHERE total_bookings >= 2) / count(*)
FROM dim_customer
