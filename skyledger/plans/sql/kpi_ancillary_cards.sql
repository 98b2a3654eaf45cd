-- Ancillary headline cards in one row.
SELECT sum(bookings)::BIGINT AS total_bookings, sum(arpu_ancillary * bookings) AS total_ancillary_usd,
  sum(attach_rate_pct * bookings) / sum(bookings) AS avg_attach_pct,
  (SELECT count(*) FROM rule_upsell_ready) AS n_upsell
FROM dash_ancillary_attach
