-- Disrupted flight rows and their share by root cause.
SELECT disruption_root_cause AS root_cause, count(*) AS n_disruptions,
  round(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS share_pct
FROM fct_flights WHERE disruption_root_cause IS NOT NULL GROUP BY 1
