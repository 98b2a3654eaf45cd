-- Reviews per rating value.
SELECT rating, count(*) AS reviews FROM customer_reviews GROUP BY 1
