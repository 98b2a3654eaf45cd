-- Aircraft types with a size class by total seats.
SELECT *, CASE WHEN seats_total >= 200 THEN 'Long-Haul' WHEN seats_total >= 150 THEN 'Medium-Haul' ELSE 'Short-Haul' END AS aircraft_class
FROM aircraft_fleet
