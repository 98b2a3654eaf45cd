-- One row per day from the first to the last flight date.
WITH d AS (
  SELECT unnest(generate_series((SELECT min(flight_date) FROM flights), (SELECT max(flight_date) FROM flights), INTERVAL 1 DAY))::DATE AS date_day
)
SELECT date_day, year(date_day)::INTEGER AS year, month(date_day)::INTEGER AS month, day(date_day)::INTEGER AS day,
  dayofweek(date_day)::INTEGER AS day_of_week, dayofyear(date_day)::INTEGER AS day_of_year,
  weekofyear(date_day)::INTEGER AS iso_week, strftime(date_day, '%Y-%m') AS year_month,
  CASE WHEN dayofweek(date_day) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
  strftime(date_day, '%b %Y') AS month_label
FROM d
