-- Order ids held by two or more rows, with their count of distinct whole rows.
WITH rows_by_id AS (
    SELECT order_id, count(*) AS copies FROM source_orders GROUP BY order_id
), distinct_rows AS (
    SELECT order_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT order_id, sales_rep, region, product,
                 CASE WHEN isnan(amount) THEN 'NaN' WHEN amount = 0 THEN '0'
                      ELSE CAST(amount AS VARCHAR) END AS amount,
                 order_date
          FROM source_orders)
    GROUP BY order_id
)
SELECT r.order_id, r.copies, d.distinct_rows
FROM rows_by_id r JOIN distinct_rows d ON r.order_id IS NOT DISTINCT FROM d.order_id
WHERE r.copies >= 2
