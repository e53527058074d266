-- Each order day's row count beside the count of the calendar day before.
WITH counts AS (
    SELECT order_day, count(*) AS rows
    FROM (SELECT CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day FROM source_orders)
    WHERE order_day IS NOT NULL
    GROUP BY order_day
)
SELECT c.order_day, c.rows, p.rows AS prev_rows,
       CAST(c.rows AS DOUBLE) / p.rows - 1 AS change
FROM counts c LEFT JOIN counts p ON p.order_day = c.order_day - INTERVAL 1 DAY
