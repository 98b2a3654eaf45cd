-- The three routes with the lowest NPS proxy.
SELECT route_id, route_label, reviews, nps_proxy FROM dash_review_trends
ORDER BY nps_proxy ASC NULLS LAST, route_id ASC NULLS LAST LIMIT 3
