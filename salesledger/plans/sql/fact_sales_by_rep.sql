-- Rep facts: amount total and order count per rep, region and order day.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS clean_amount
    FROM source_orders
)
SELECT sales_rep, region, order_day AS order_date,
       coalesce(sum(clean_amount), 0.0) AS total_amount,
       count(order_id) AS order_count
FROM dated
WHERE sales_rep IS NOT NULL AND region IS NOT NULL AND order_day IS NOT NULL
GROUP BY sales_rep, region, order_day
