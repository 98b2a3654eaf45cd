-- Ancillary revenue per item family across fare families.
SELECT 'Baggage' AS item, sum(total_baggage_usd) AS revenue FROM dash_ancillary_attach
UNION ALL SELECT 'Seat', sum(total_seat_usd) FROM dash_ancillary_attach
UNION ALL SELECT 'Meal', sum(total_meal_usd) FROM dash_ancillary_attach
UNION ALL SELECT 'Lounge', sum(total_lounge_usd) FROM dash_ancillary_attach
UNION ALL SELECT 'Upgrade', sum(total_upgrade_usd) FROM dash_ancillary_attach
