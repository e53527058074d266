-- The distinct rows of each order day whose last load fails the gate, with what is wrong with each.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day FROM staged_orders
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY order_day ORDER BY _loaded_at DESC, _load_id COLLATE "C" DESC) AS newest
    FROM dated WHERE order_day IS NOT NULL
), last AS (
    SELECT * FROM ranked WHERE newest = 1
), failed AS (
    SELECT order_day FROM last GROUP BY order_day
    HAVING count(*) FILTER (WHERE amount IS NULL OR isnan(amount) OR amount < 0) > 0
        OR count(*) > count(DISTINCT coalesce(CAST(order_id AS VARCHAR), 'null'))
), kinds AS (
    SELECT order_day, order_id, sales_rep, region, product, amount, order_date, count(*) AS copies
    FROM last WHERE order_day IN (SELECT order_day FROM failed) GROUP BY ALL
)
SELECT *, nullif(concat_ws('; ',
    CASE WHEN amount IS NULL OR isnan(amount) THEN 'null values in amount' END,
    CASE WHEN amount < 0 AND NOT isnan(amount) THEN 'negative values in amount' END,
    CASE WHEN count(*) OVER (PARTITION BY order_day, order_id) > 1 THEN 'duplicate order_id values' END), '') AS problems
FROM kinds
