-- Amount total per region text.
SELECT region, coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0.0) AS revenue
FROM source_orders
WHERE region IS NOT NULL
GROUP BY region
