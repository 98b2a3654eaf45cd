-- All semantic-layer metrics per calendar month, each fact on its own date.
WITH f AS (
  SELECT date_trunc('month', flight_date)::DATE AS month_start,
    sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS total_revenue_usd,
    sum(round(total_operating_cost_usd * 100)::BIGINT) / 100.0 AS total_operating_cost_usd,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS margin_usd,
    sum(ask)::BIGINT AS ask, sum(rpk)::BIGINT AS rpk, count(*) AS flights_count,
    count(*) FILTER (WHERE is_on_time) AS on_time_flights, count(*) FILTER (WHERE is_cancelled) AS cancelled_flights
  FROM fct_flights GROUP BY 1
), b AS (
  SELECT date_trunc('month', booking_date)::DATE AS month_start, count(*) AS bookings_count,
    count(*) FILTER (WHERE has_any_ancillary) AS bookings_with_ancillary,
    sum(round(ancillary_revenue_usd * 100)::BIGINT) / 100.0 AS ancillary_revenue_usd
  FROM fct_bookings GROUP BY 1
), r AS (
  SELECT date_trunc('month', review_date)::DATE AS month_start, count(*) AS reviews_count, avg(rating) AS average_review_rating,
    count(*) FILTER (WHERE is_promoter) AS promoter_count, count(*) FILTER (WHERE is_detractor) AS detractor_count
  FROM fct_reviews_sentiment GROUP BY 1
), k AS (SELECT month_start FROM f UNION SELECT month_start FROM b UNION SELECT month_start FROM r),
m AS (
  SELECT k.month_start, f.total_revenue_usd, f.total_operating_cost_usd, f.margin_usd, f.ask, f.rpk, f.flights_count,
    f.on_time_flights, f.cancelled_flights, b.bookings_count, b.bookings_with_ancillary, b.ancillary_revenue_usd,
    r.reviews_count, r.average_review_rating, r.promoter_count, r.detractor_count
  FROM k LEFT JOIN f ON f.month_start IS NOT DISTINCT FROM k.month_start
  LEFT JOIN b ON b.month_start IS NOT DISTINCT FROM k.month_start
  LEFT JOIN r ON r.month_start IS NOT DISTINCT FROM k.month_start
), x AS (
  SELECT *,
    CASE WHEN total_revenue_usd <> 0 THEN margin_usd / total_revenue_usd END AS route_margin_pct,
    CASE WHEN ask <> 0 THEN rpk / ask END AS load_factor,
    CASE WHEN ask <> 0 THEN total_revenue_usd / ask END AS rask,
    CASE WHEN ask <> 0 THEN total_operating_cost_usd / ask END AS cask,
    CASE WHEN flights_count <> 0 THEN on_time_flights / flights_count END AS on_time_performance,
    CASE WHEN flights_count <> 0 THEN cancelled_flights / flights_count END AS cancellation_rate,
    CASE WHEN bookings_count <> 0 THEN bookings_with_ancillary / bookings_count END AS ancillary_attach_rate,
    CASE WHEN bookings_count <> 0 THEN ancillary_revenue_usd / bookings_count END AS arpu_ancillary_usd,
    CASE WHEN reviews_count <> 0 THEN promoter_count / reviews_count END AS promoter_share,
    CASE WHEN reviews_count <> 0 THEN detractor_count / reviews_count END AS detractor_share
  FROM m
)
SELECT *, promoter_share - detractor_share AS nps_proxy FROM x
