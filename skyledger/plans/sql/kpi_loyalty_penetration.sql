-- Share of customers holding a tier with loyalty activity in the 90 days to the last transaction date.
WITH a AS (SELECT max(txn_date) AS as_of FROM loyalty_transactions),
act AS (
  SELECT DISTINCT l.customer_id FROM loyalty_transactions l, a
  WHERE l.txn_date BETWEEN (a.as_of - INTERVAL 89 DAY)::DATE AND a.as_of
), n AS (SELECT count(*) AS customers FROM customers),
p AS (SELECT count(*) AS active_90d FROM customers WHERE loyalty_tier IS NOT NULL AND customer_id IN (SELECT customer_id FROM act))
SELECT a.as_of, n.customers, p.active_90d, CASE WHEN n.customers > 0 THEN p.active_90d / n.customers END AS penetration
FROM a, n, p
