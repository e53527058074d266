-- Order-date texts that give no order day, with their row counts.
SELECT order_date, count(*) AS rows
FROM (SELECT order_date, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day FROM source_orders)
WHERE order_date IS NOT NULL AND order_day IS NULL
GROUP BY order_date
