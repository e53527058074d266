-- Staged rows whose amount no source row of the same order id and order day carries.
WITH source AS (
    SELECT order_id, amount, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day
    FROM source_orders
), staged AS (
    SELECT _load_id, order_id, amount, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day
    FROM staged_orders
), per_key AS (
    SELECT order_day, order_id, count(*) AS source_rows,
           min(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS source_min_amount,
           max(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS source_max_amount
    FROM source WHERE order_id IS NOT NULL AND order_day IS NOT NULL
    GROUP BY order_day, order_id
)
SELECT t._load_id, t.order_id, t.order_day, t.amount AS staged_amount,
       k.source_rows, k.source_min_amount, k.source_max_amount
FROM staged t JOIN per_key k ON k.order_day = t.order_day AND k.order_id = t.order_id
WHERE NOT EXISTS (
    SELECT 1 FROM source s
    WHERE s.order_day = t.order_day AND s.order_id = t.order_id
      AND (s.amount IS NOT DISTINCT FROM t.amount OR (isnan(s.amount) AND isnan(t.amount))))
