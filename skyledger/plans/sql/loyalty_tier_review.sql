WITH period AS (SELECT max(txn_date) AS as_of FROM loyalty_transactions),
earned AS (
    SELECT customer_id, sum(miles_amount) AS miles
    FROM (SELECT DISTINCT * FROM loyalty_transactions), period
    WHERE txn_type = 'Earn' AND txn_date > as_of - INTERVAL 1 YEAR AND txn_date <= as_of
    GROUP BY customer_id
), tiers AS (
    SELECT c.customer_id, loyalty_tier AS held_tier, CAST(coalesce(miles, 0) AS BIGINT) AS qualifying_miles,
           CASE WHEN miles >= 50000 THEN 'Gold' WHEN miles >= 10000 THEN 'Silver' ELSE 'Explorer' END AS earned_tier
    FROM customers c LEFT JOIN earned e ON e.customer_id = c.customer_id
    WHERE loyalty_tier IN ('Explorer', 'Silver', 'Gold')
)
SELECT *,
       CASE sign(list_position(['Explorer', 'Silver', 'Gold'], earned_tier) - list_position(['Explorer', 'Silver', 'Gold'], held_tier))
           WHEN 1 THEN 'up' WHEN 0 THEN 'same' ELSE 'down' END AS move,
       CASE earned_tier WHEN 'Explorer' THEN 10000 - qualifying_miles WHEN 'Silver' THEN 50000 - qualifying_miles END AS miles_to_next
FROM tiers
