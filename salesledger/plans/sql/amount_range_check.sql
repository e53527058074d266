-- Per order day, amounts below 0 and above 1,000,000.
WITH dated AS (
    SELECT CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS clean_amount FROM source_orders
)
SELECT order_day,
       count(*) FILTER (WHERE clean_amount < 0) AS below,
       count(*) FILTER (WHERE clean_amount > 1000000) AS above
FROM dated
GROUP BY order_day
HAVING count(*) FILTER (WHERE clean_amount < 0 OR clean_amount > 1000000) > 0
