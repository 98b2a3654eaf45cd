-- Expected miles (half to even) against credited Earn miles per revenue booking of a member.
WITH cr AS (
  SELECT related_booking_id AS booking_id, sum(miles_amount)::BIGINT AS credited_miles
  FROM (SELECT DISTINCT * FROM loyalty_transactions)
  WHERE txn_type = 'Earn' AND related_booking_id IS NOT NULL GROUP BY 1
), e AS (
  SELECT b.booking_id, b.customer_id, c.loyalty_tier, b.ticket_price_usd,
    round_even(b.ticket_price_usd::DECIMAL(18,2) * CASE c.loyalty_tier WHEN 'Explorer' THEN 1.00 WHEN 'Silver' THEN 1.25 WHEN 'Gold' THEN 1.50 END, 0)::BIGINT AS expected_miles
  FROM current_bookings b JOIN customers c USING (customer_id)
  WHERE b.booking_status IN ('Flown', 'Confirmed') AND c.loyalty_tier IN ('Explorer', 'Silver', 'Gold')
)
SELECT e.*, cr.credited_miles, cr.credited_miles - e.expected_miles AS gap
FROM e LEFT JOIN cr USING (booking_id)
