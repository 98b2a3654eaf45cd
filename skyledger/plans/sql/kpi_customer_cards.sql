-- Customer headline cards in one row.
WITH d AS (SELECT count(*) AS total_customers, count(*) FILTER (WHERE has_loyalty_activity) AS loyalty_active FROM dim_customer),
s AS (SELECT sum(avg_ltv * n_customers) / sum(n_customers) AS avg_ltv FROM dash_customer_summary),
r AS (SELECT count(*) AS n_at_risk FROM rule_atrisk_customer)
SELECT d.total_customers, d.loyalty_active,
  CASE WHEN d.total_customers > 0 THEN d.loyalty_active / d.total_customers END AS loyalty_active_share,
  s.avg_ltv, r.n_at_risk
FROM d, s, r
