-- Customer dimension: booking value, fare mix, loyalty activity, support load.
WITH bk AS (
  SELECT customer_id, count(*) AS total_bookings,
    sum(round(ticket_price_usd * 100)::BIGINT + round(ancillary_revenue_usd * 100)::BIGINT) AS rc,
    sum(round(ticket_price_usd * 100)::BIGINT) AS tc,
    sum(round(ancillary_revenue_usd * 100)::BIGINT) AS ac,
    min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date,
    count(*) FILTER (WHERE fare_class = 'Business') AS bookings_business,
    count(*) FILTER (WHERE fare_class = 'Premium Economy') AS bookings_premium_eco,
    count(*) FILTER (WHERE fare_class = 'Economy') AS bookings_economy,
    count(*) FILTER (WHERE ancillary_revenue_usd > 0) AS bookings_with_ancillary
  FROM current_bookings WHERE booking_status IN ('Flown', 'Confirmed') GROUP BY 1
), ly AS (
  SELECT customer_id, count(*) AS loyalty_txn_count,
    count(*) FILTER (WHERE txn_type = 'Earn') AS earn_event_count,
    count(*) FILTER (WHERE txn_type = 'Redeem') AS redeem_event_count,
    sum(miles_amount) FILTER (WHERE txn_type = 'Earn') AS miles_earned,
    sum(abs(miles_amount)) FILTER (WHERE txn_type = 'Redeem') AS miles_redeemed,
    max(txn_date) AS last_loyalty_activity_date
  FROM (SELECT DISTINCT * FROM loyalty_transactions) GROUP BY 1
), tk AS (
  SELECT customer_id, count(*) AS support_ticket_count,
    count(*) FILTER (WHERE severity = 'High') AS high_severity_tickets
  FROM support_tickets GROUP BY 1
)
SELECT c.customer_id, c.customer_segment, c.loyalty_tier, c.country, c.signup_date,
  coalesce(bk.total_bookings, 0)::BIGINT AS total_bookings,
  coalesce(bk.rc, 0) / 100.0 AS lifetime_revenue_usd,
  coalesce(bk.tc, 0) / 100.0 AS lifetime_ticket_revenue_usd,
  coalesce(bk.ac, 0) / 100.0 AS lifetime_ancillary_revenue_usd,
  bk.first_booking_date, bk.last_booking_date,
  coalesce(bk.bookings_business, 0)::BIGINT AS bookings_business,
  coalesce(bk.bookings_premium_eco, 0)::BIGINT AS bookings_premium_eco,
  coalesce(bk.bookings_economy, 0)::BIGINT AS bookings_economy,
  coalesce(bk.bookings_with_ancillary, 0)::BIGINT AS bookings_with_ancillary,
  coalesce(ly.loyalty_txn_count, 0)::BIGINT AS loyalty_txn_count,
  coalesce(ly.earn_event_count, 0)::BIGINT AS earn_event_count,
  coalesce(ly.redeem_event_count, 0)::BIGINT AS redeem_event_count,
  coalesce(ly.miles_earned, 0)::BIGINT AS miles_earned,
  coalesce(ly.miles_redeemed, 0)::BIGINT AS miles_redeemed,
  ly.last_loyalty_activity_date,
  coalesce(ly.loyalty_txn_count, 0) > 0 AS has_loyalty_activity,
  coalesce(tk.support_ticket_count, 0)::BIGINT AS support_ticket_count,
  coalesce(tk.high_severity_tickets, 0)::BIGINT AS high_severity_tickets,
  CASE WHEN bk.total_bookings > 0 THEN coalesce(ly.earn_event_count, 0) / bk.total_bookings END AS earn_events_per_booking,
  CASE WHEN bk.total_bookings > 0 THEN bk.bookings_with_ancillary / bk.total_bookings END AS personal_ancillary_attach_rate,
  coalesce(c.loyalty_tier IN ('Silver', 'Gold'), false) AS is_premium_loyalty,
  coalesce(c.customer_segment IN ('Business', 'Premium'), false) AS is_high_value_segment
FROM customers c
LEFT JOIN bk USING (customer_id) LEFT JOIN ly USING (customer_id) LEFT JOIN tk USING (customer_id)
