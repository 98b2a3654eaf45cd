-- Mean lifetime value per segment from the segment-by-tier groups, weighted by size.
SELECT customer_segment, sum(n_customers)::BIGINT AS n_customers,
  sum(avg_ltv * n_customers) / sum(n_customers) AS avg_ltv
FROM dash_customer_summary GROUP BY 1
