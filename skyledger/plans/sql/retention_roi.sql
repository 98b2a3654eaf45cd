-- Revenue at stake in the at-risk cohort and the value protected at 30 % retention.
SELECT count(*) AS n_at_risk, coalesce(sum(round(lifetime_revenue_usd * 100)::BIGINT) / 100.0, 0.0) AS ltv_at_risk_usd,
  coalesce(sum(round(lifetime_revenue_usd * 100)::BIGINT) / 100.0, 0.0) * 0.3 AS protected_ltv_usd
FROM rule_atrisk_customer
