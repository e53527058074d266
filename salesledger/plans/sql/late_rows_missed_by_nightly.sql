-- Per order day held in staging, source rows that no load which passed its gate holds.
WITH source AS (
    SELECT order_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
        CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day
    FROM source_orders
), staged AS (
    SELECT order_id, _load_id,
        CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day
    FROM staged_orders
), passing AS (
    SELECT _load_id FROM staged_orders GROUP BY _load_id
    HAVING count(*) = count(CASE WHEN isnan(amount) THEN NULL ELSE amount END)
       AND count(*) FILTER (WHERE amount < 0) = 0
       AND count(DISTINCT order_id) + CAST(count(*) > count(order_id) AS INT) = count(*)
), loaded AS (
    SELECT * FROM staged WHERE _load_id IN (SELECT _load_id FROM passing)
), days AS (
    SELECT DISTINCT order_day FROM staged WHERE order_day IS NOT NULL
)
SELECT d.order_day,
       (SELECT count(*) FROM source s WHERE s.order_day = d.order_day) AS source_rows,
       (SELECT count(*) FROM source s
        WHERE s.order_day = d.order_day
          AND (s.order_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM loaded l WHERE l.order_day = s.order_day))
          AND NOT EXISTS (SELECT 1 FROM loaded t WHERE t.order_day = s.order_day
                                                   AND t.order_id = s.order_id)) AS missed_rows,
       (SELECT coalesce(sum(s.amount), 0.0) FROM source s
        WHERE s.order_day = d.order_day
          AND (s.order_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM loaded l WHERE l.order_day = s.order_day))
          AND NOT EXISTS (SELECT 1 FROM loaded t WHERE t.order_day = s.order_day
                                                   AND t.order_id = s.order_id)) AS missed_revenue
FROM days d
