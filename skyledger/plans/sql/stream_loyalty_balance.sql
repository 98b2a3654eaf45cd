-- Miles balance per customer, each transaction id counted once.
WITH t AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loyalty_txn_id) AS rn FROM loyalty_transactions) WHERE rn = 1)
SELECT customer_id,
  coalesce(sum(miles_amount) FILTER (WHERE txn_type = 'Earn'), 0)::BIGINT AS miles_earned,
  coalesce(sum(abs(miles_amount)) FILTER (WHERE txn_type = 'Redeem'), 0)::BIGINT AS miles_redeemed,
  sum(miles_amount)::BIGINT AS balance, max(txn_date) AS last_txn_date
FROM t GROUP BY 1
