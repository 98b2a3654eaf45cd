-- Each route in a load-factor by margin quadrant.
SELECT route_id, route_label, avg_load_factor_pct, margin_pct,
  CASE WHEN avg_load_factor_pct IS NULL OR margin_pct IS NULL THEN NULL
       WHEN avg_load_factor_pct > 50 AND margin_pct > 0 THEN 'Grow'
       WHEN margin_pct > 0 THEN 'Defend / Reprice'
       WHEN avg_load_factor_pct > 50 THEN 'Fix demand'
       ELSE 'Review' END AS quadrant
FROM dash_route_summary
