-- On-time performance by the 15-minute rule per route.
SELECT route_id, count(*) AS flights,
  count(*) FILTER (WHERE flight_status <> 'Cancelled' AND delay_min <= 15) AS on_time_15,
  count(*) FILTER (WHERE flight_status <> 'Cancelled' AND delay_min <= 15) / count(*) AS otp15
FROM flights GROUP BY 1
