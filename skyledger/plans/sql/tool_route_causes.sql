-- The three most frequent disruption root causes per route.
SELECT route_id, rank::INTEGER AS rank, cause, n FROM (
  SELECT route_id, disruption_root_cause AS cause, count(*) AS n,
    row_number() OVER (PARTITION BY route_id ORDER BY count(*) DESC, disruption_root_cause) AS rank
  FROM fct_flights WHERE disruption_root_cause IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 3
