-- Per order day of 2024-01-01 to 2024-06-30 whose rows pass the gate, that day's KPI row.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS clean_amount FROM source_orders
), in_range AS (
    SELECT * FROM dated WHERE order_day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
), passing AS (
    SELECT order_day FROM in_range GROUP BY order_day
    HAVING count(*) > 0
           AND count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) = 0
           AND count(*) FILTER (WHERE amount < 0) = 0
           AND count(*) = count(DISTINCT coalesce(CAST(order_id AS VARCHAR), 'null'))
), regions AS (
    SELECT order_day, region,
           row_number() OVER (PARTITION BY order_day
                              ORDER BY coalesce(sum(clean_amount), 0.0) DESC,
                                       region COLLATE "C") AS rank
    FROM in_range WHERE region IS NOT NULL GROUP BY order_day, region
)
SELECT d.order_day AS report_date,
       coalesce(sum(clean_amount), 0.0) AS total_revenue,
       count(*) AS total_orders,
       CASE WHEN count(clean_amount) > 0
            THEN coalesce(sum(clean_amount), 0.0) / count(clean_amount) END AS avg_order_value,
       count(DISTINCT sales_rep) AS active_reps,
       any_value(r.region) AS top_region
FROM in_range d
JOIN passing p USING (order_day)
LEFT JOIN (SELECT order_day, region FROM regions WHERE rank = 1) r USING (order_day)
GROUP BY d.order_day
