-- Flight rows and their share by status.
SELECT flight_status, count(*) AS n, round(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS share_pct
FROM fct_flights GROUP BY 1
