-- An exported table reads back to exactly its rows.
SELECT * FROM customer_reviews
