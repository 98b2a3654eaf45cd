-- Pro-forma route margin at 65 % and 75 % load factor: revenue scales, cost fixed.
WITH g AS (
  SELECT route_id,
    sum(round(total_revenue_usd * 100)::BIGINT) / 100.0 AS revenue_usd,
    sum(round(total_operating_cost_usd * 100)::BIGINT) / 100.0 AS cost_usd,
    sum(round(margin_usd * 100)::BIGINT) / 100.0 AS actual_margin_usd,
    CASE WHEN sum(ask) > 0 THEN sum(rpk) / sum(ask) END AS actual_load_factor
  FROM fct_flights GROUP BY 1
), t AS (SELECT unnest([0.65, 0.75])::DOUBLE AS target_load_factor)
SELECT route_id, target_load_factor, actual_load_factor, revenue_usd, cost_usd, actual_margin_usd,
  CASE WHEN actual_load_factor IS NOT NULL AND actual_load_factor <> 0 AND cost_usd IS NOT NULL
       THEN revenue_usd * target_load_factor / actual_load_factor - cost_usd END AS proforma_margin_usd
FROM g CROSS JOIN t
