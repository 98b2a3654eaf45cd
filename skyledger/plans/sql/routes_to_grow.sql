-- Profitable routes with spare capacity.
SELECT route_id, route_label, margin_pct, avg_load_factor_pct FROM dash_route_summary
WHERE margin_pct > 0 AND avg_load_factor_pct < 70
