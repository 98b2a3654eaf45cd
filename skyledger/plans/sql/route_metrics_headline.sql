-- Routes, profitable routes, and the best and worst route by margin percent.
WITH t AS (SELECT route_id, margin_pct FROM tool_route_metrics),
b AS (SELECT route_id AS best_route_id, margin_pct AS best_margin_pct FROM t WHERE margin_pct IS NOT NULL
      ORDER BY margin_pct DESC, route_id LIMIT 1),
w AS (SELECT route_id AS worst_route_id, margin_pct AS worst_margin_pct FROM t WHERE margin_pct IS NOT NULL
      ORDER BY margin_pct ASC, route_id LIMIT 1)
SELECT (SELECT count(*) FROM t) AS routes, (SELECT count(*) FROM t WHERE margin_pct > 0) AS profitable_routes,
  b.best_route_id, b.best_margin_pct, w.worst_route_id, w.worst_margin_pct
FROM (SELECT 1) x LEFT JOIN b ON true LEFT JOIN w ON true
