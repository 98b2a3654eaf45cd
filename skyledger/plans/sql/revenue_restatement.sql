WITH months AS (
    SELECT DISTINCT route_id, CAST(date_trunc('month', flight_date) AS DATE) AS month_start FROM flights
), points AS (
    SELECT route_id, month_start, last_day(CAST(x AS DATE)) AS as_of
    FROM (
        SELECT *, unnest(generate_series(month_start, greatest(month_start, (SELECT CAST(max(updated_at) AS DATE) FROM bookings)), INTERVAL 1 MONTH)) AS x
        FROM months
    )
), states AS (
    SELECT as_of, booking_id,
           max_by({'flight_id': flight_id, 'status': booking_status, 'usd': ticket_price_usd + ancillary_revenue_usd}, updated_at) AS b
    FROM (SELECT DISTINCT as_of FROM points) JOIN bookings ON updated_at < as_of + INTERVAL 1 DAY
    GROUP BY as_of, booking_id
), sums AS (
    SELECT as_of, f.route_id, CAST(date_trunc('month', f.flight_date) AS DATE) AS month_start, count(*) AS pax, round(sum(b.usd), 2) AS usd
    FROM states JOIN flights f ON f.flight_id = b.flight_id
    WHERE b.status IN ('Flown', 'Confirmed')
    GROUP BY ALL
)
SELECT p.route_id, p.month_start, p.as_of, coalesce(pax, 0) AS pax, coalesce(usd, 0) AS revenue_usd,
       round(coalesce(usd, 0) - first_value(coalesce(usd, 0)) OVER (PARTITION BY p.route_id, p.month_start ORDER BY p.as_of), 2) AS change_usd
FROM points p LEFT JOIN sums s ON s.route_id = p.route_id AND s.month_start = p.month_start AND s.as_of = p.as_of
