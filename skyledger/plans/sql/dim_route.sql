-- Route dimension with role-played origin and destination airports.
SELECT r.route_id, r.origin_airport_code, o.city AS origin_city, o.country AS origin_country,
  r.destination_airport_code, d.city AS destination_city, d.country AS destination_country,
  r.route_type, r.distance_km, r.block_time_min,
  r.origin_airport_code || ' → ' || r.destination_airport_code AS route_label
FROM routes r
LEFT JOIN airports o ON o.airport_code = r.origin_airport_code
LEFT JOIN airports d ON d.airport_code = r.destination_airport_code
