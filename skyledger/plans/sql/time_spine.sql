-- One row per day of the flight date span.
SELECT unnest(generate_series((SELECT min(flight_date) FROM flights), (SELECT max(flight_date) FROM flights), INTERVAL 1 DAY))::DATE AS date_day
