-- Reps on orders who match no roster name exactly, with their row counts.
SELECT o.sales_rep, count(*) AS orders
FROM source_orders o
WHERE o.sales_rep IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rep_roster r WHERE r.sales_rep = o.sales_rep)
GROUP BY o.sales_rep
