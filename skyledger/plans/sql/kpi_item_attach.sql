-- Attach rate of each item family by customer segment over all current bookings.
WITH b AS (SELECT f.*, c.customer_segment FROM fct_bookings f LEFT JOIN customers c USING (customer_id)),
t AS (SELECT unnest(['baggage', 'seat', 'meal', 'lounge', 'priority', 'upgrade']) AS item_type)
SELECT customer_segment, item_type, count(*) AS bookings,
  count(*) FILTER (WHERE CASE item_type WHEN 'baggage' THEN anc_baggage_usd WHEN 'seat' THEN anc_seat_usd
    WHEN 'meal' THEN anc_meal_usd WHEN 'lounge' THEN anc_lounge_usd WHEN 'priority' THEN anc_priority_usd
    ELSE anc_upgrade_usd END > 0) AS buying,
  count(*) FILTER (WHERE CASE item_type WHEN 'baggage' THEN anc_baggage_usd WHEN 'seat' THEN anc_seat_usd
    WHEN 'meal' THEN anc_meal_usd WHEN 'lounge' THEN anc_lounge_usd WHEN 'priority' THEN anc_priority_usd
    ELSE anc_upgrade_usd END > 0) / count(*) AS attach_rate
FROM b CROSS JOIN t GROUP BY 1, 2
