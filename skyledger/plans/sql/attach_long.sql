-- Attach percentages by fare family and item, long form.
SELECT fare_family, 'Lounge' AS item, attach_lounge_pct AS attach_pct FROM dash_ancillary_attach
UNION ALL SELECT fare_family, 'Upgrade', attach_upgrade_pct FROM dash_ancillary_attach
UNION ALL SELECT fare_family, 'Meal', attach_meal_pct FROM dash_ancillary_attach
UNION ALL SELECT fare_family, 'Seat', attach_seat_pct FROM dash_ancillary_attach
