-- Order ids staged under two or more load ids.
SELECT order_id, count(DISTINCT _load_id) AS loads, count(*) AS rows
FROM staged_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT _load_id) >= 2
