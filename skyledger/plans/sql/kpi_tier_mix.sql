-- Customers per loyalty tier and their share.
SELECT loyalty_tier, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM customers GROUP BY 1
