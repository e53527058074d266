-- Per order day, revenue the rep facts miss because rep or region is null.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS clean_amount FROM source_orders
)
SELECT order_day,
       coalesce(sum(clean_amount), 0.0) AS total_revenue,
       coalesce(sum(clean_amount) FILTER (WHERE sales_rep IS NOT NULL AND region IS NOT NULL),
                0.0) AS fact_revenue,
       count(*) FILTER (WHERE sales_rep IS NULL OR region IS NULL) AS excluded_rows,
       coalesce(sum(clean_amount), 0.0)
           - coalesce(sum(clean_amount) FILTER (WHERE sales_rep IS NOT NULL
                                                 AND region IS NOT NULL), 0.0) AS gap
FROM dated
WHERE order_day IS NOT NULL
GROUP BY order_day
