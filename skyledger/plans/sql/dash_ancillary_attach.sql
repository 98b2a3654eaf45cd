-- Attach rates, spend per booking and item totals by fare family (Flown or Confirmed).
SELECT fare_family, count(*) AS bookings,
  round(sum(round(ticket_price_usd * 100)::BIGINT) / 100.0 / count(*), 0) AS avg_ticket_usd,
  round(sum(round(ancillary_revenue_usd * 100)::BIGINT) / 100.0 / count(*), 2) AS arpu_ancillary,
  round(count(*) FILTER (WHERE has_any_ancillary) * 100.0 / count(*), 1) AS attach_rate_pct,
  round(count(*) FILTER (WHERE bought_lounge) * 100.0 / count(*), 1) AS attach_lounge_pct,
  round(count(*) FILTER (WHERE bought_upgrade) * 100.0 / count(*), 1) AS attach_upgrade_pct,
  round(count(*) FILTER (WHERE bought_meal) * 100.0 / count(*), 1) AS attach_meal_pct,
  round(count(*) FILTER (WHERE bought_seat_selection) * 100.0 / count(*), 1) AS attach_seat_pct,
  round(sum(round(anc_lounge_usd * 100)::BIGINT) / 100.0, 0) AS total_lounge_usd,
  round(sum(round(anc_upgrade_usd * 100)::BIGINT) / 100.0, 0) AS total_upgrade_usd,
  round(sum(round(anc_meal_usd * 100)::BIGINT) / 100.0, 0) AS total_meal_usd,
  round(sum(round(anc_seat_usd * 100)::BIGINT) / 100.0, 0) AS total_seat_usd,
  round(sum(round(anc_baggage_usd * 100)::BIGINT) / 100.0, 0) AS total_baggage_usd
FROM fct_bookings WHERE booking_status IN ('Flown', 'Confirmed') GROUP BY 1
