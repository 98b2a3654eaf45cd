-- Topic tags, as written, in reviews rated 2 or lower.
SELECT tag, count(*) AS mentions
FROM (SELECT unnest(string_split(topics, ';')) AS tag FROM customer_reviews WHERE rating <= 2 AND topics IS NOT NULL)
WHERE tag <> '' GROUP BY 1
