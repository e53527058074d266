-- Per rep and order day, orders dated before the rep was hired or after they left.
WITH dated AS (
    SELECT sales_rep, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
        CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day
    FROM source_orders
)
SELECT d.sales_rep, d.order_day, r.hired_on, r.left_on,
       count(*) AS orders, coalesce(sum(d.amount), 0.0) AS revenue
FROM dated d JOIN rep_roster r ON r.sales_rep = d.sales_rep
WHERE d.order_day IS NOT NULL
  AND (d.order_day < r.hired_on OR (r.left_on IS NOT NULL AND d.order_day > r.left_on))
GROUP BY d.sales_rep, d.order_day, r.hired_on, r.left_on
