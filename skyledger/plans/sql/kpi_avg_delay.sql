-- Mean delay of Delayed flights per route and month.
SELECT route_id, date_trunc('month', flight_date)::DATE AS month_start, count(*) AS delayed_flights,
  avg(delay_min) AS avg_delay_min
FROM flights WHERE flight_status = 'Delayed' AND delay_min IS NOT NULL GROUP BY 1, 2
