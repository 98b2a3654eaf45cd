-- One profile row per customer with recency, open tickets, reviews and cohort membership.
WITH a AS (SELECT max(flight_date) AS as_of FROM flights),
tk AS (SELECT customer_id, count(*) FILTER (WHERE status = 'Open') AS open_tickets FROM support_tickets GROUP BY 1),
rv AS (SELECT customer_id, count(*) AS reviews_written, avg(rating) AS avg_rating_given FROM customer_reviews GROUP BY 1)
SELECT d.customer_id, d.customer_segment, d.loyalty_tier, d.total_bookings, d.lifetime_revenue_usd,
  date_diff('day', d.last_booking_date, a.as_of)::INTEGER AS days_since_last_booking,
  coalesce(tk.open_tickets, 0) AS open_tickets, coalesce(rv.reviews_written, 0) AS reviews_written, rv.avg_rating_given,
  d.customer_id IN (SELECT customer_id FROM rule_atrisk_customer) AS is_atrisk,
  d.customer_id IN (SELECT customer_id FROM rule_atrisk_v2) AS is_atrisk_v2,
  d.customer_id IN (SELECT customer_id FROM rule_upsell_ready) AS is_upsell_ready
FROM dim_customer d CROSS JOIN a LEFT JOIN tk USING (customer_id) LEFT JOIN rv USING (customer_id)
