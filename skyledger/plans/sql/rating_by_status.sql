-- Mean rating by the reviewed flight's status.
SELECT flight_status, count(*) AS reviews, count(rating) AS rated, avg(rating) AS mean_rating
FROM fct_reviews_sentiment GROUP BY 1
