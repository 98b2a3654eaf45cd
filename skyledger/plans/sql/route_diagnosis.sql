-- Healthy / narrow / loss diagnosis per route with seat-fill, demand and unit-cost notes.
WITH e AS (SELECT * FROM tool_route_explain),
d AS (
  SELECT route_id, margin_pct, lf_pct, unit_spread,
    CASE WHEN margin_pct >= 15 THEN 'healthy' WHEN margin_pct >= 0 THEN 'narrow' WHEN margin_pct < 0 THEN 'loss' END AS diagnosis
  FROM e
)
SELECT *, coalesce(diagnosis = 'narrow' AND lf_pct < 60, false) AS fill_seats_note,
  coalesce(diagnosis = 'loss' AND lf_pct < 30, false) AS demand_note,
  coalesce(diagnosis = 'loss' AND unit_spread < 0, false) AS unit_cost_note
FROM d
