-- Bookings, mean ticket, ancillary spend per booking and revenue by channel (Flown or Confirmed).
SELECT booking_channel, count(*) AS bookings,
  round(sum(round(ticket_price_usd * 100)::BIGINT) / 100.0 / count(*), 0) AS avg_ticket_usd,
  round(sum(round(ancillary_revenue_usd * 100)::BIGINT) / 100.0 / count(*), 2) AS arpu_ancillary,
  round(sum(round(ticket_price_usd * 100)::BIGINT + round(ancillary_revenue_usd * 100)::BIGINT) / 100.0, 0) AS total_revenue_usd
FROM fct_bookings WHERE booking_status IN ('Flown', 'Confirmed') GROUP BY 1
