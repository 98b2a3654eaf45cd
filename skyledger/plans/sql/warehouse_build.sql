-- Row counts of the twelve warehouse tables.
SELECT 'dim_route' AS table_name, count(*) AS row_count FROM dim_route
UNION ALL SELECT 'dim_aircraft', count(*) FROM dim_aircraft
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fct_flights', count(*) FROM fct_flights
UNION ALL SELECT 'fct_bookings', count(*) FROM fct_bookings
UNION ALL SELECT 'fct_reviews_sentiment', count(*) FROM fct_reviews_sentiment
UNION ALL SELECT 'route_pnl_monthly', count(*) FROM route_pnl_monthly
UNION ALL SELECT 'rule_underperforming_route', count(*) FROM rule_underperforming_route
UNION ALL SELECT 'rule_atrisk_customer', count(*) FROM rule_atrisk_customer
UNION ALL SELECT 'rule_upsell_ready', count(*) FROM rule_upsell_ready
UNION ALL SELECT 'dq_report', count(*) FROM dq_report
