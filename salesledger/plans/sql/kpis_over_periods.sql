-- The KPIs of each week, month and trailing 30 days that hold orders, from the orders themselves.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS clean_amount
    FROM source_orders
), days AS (
    SELECT DISTINCT order_day FROM dated WHERE order_day IS NOT NULL
), periods AS (
    SELECT 'week' AS period, CAST(date_trunc('week', order_day) AS DATE) AS period_start,
           CAST(date_trunc('week', order_day) AS DATE) + 6 AS period_end FROM days
    UNION
    SELECT 'month', CAST(date_trunc('month', order_day) AS DATE), last_day(order_day) FROM days
    UNION
    SELECT 'last_30_days', order_day - 29, order_day FROM days
), held AS (
    SELECT * FROM periods JOIN dated ON order_day BETWEEN period_start AND period_end
), regions AS (
    SELECT period, period_end, region,
           row_number() OVER (PARTITION BY period, period_end
                              ORDER BY coalesce(sum(clean_amount), 0.0) DESC, region COLLATE "C") AS place
    FROM held WHERE region IS NOT NULL GROUP BY period, period_end, region
)
SELECT period, period_start, period_end,
       coalesce(sum(clean_amount), 0.0) AS total_revenue,
       count(*) AS total_orders,
       CASE WHEN count(clean_amount) > 0 THEN sum(clean_amount) / count(clean_amount) END AS avg_order_value,
       count(DISTINCT sales_rep) AS active_reps,
       any_value(regions.region) AS top_region
FROM held LEFT JOIN (SELECT * FROM regions WHERE place = 1) AS regions USING (period, period_end)
GROUP BY period, period_start, period_end
