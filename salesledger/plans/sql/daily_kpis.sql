-- One company-wide KPI row over all source orders.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS clean_amount
    FROM source_orders
), regions AS (
    SELECT region, coalesce(sum(clean_amount), 0.0) AS revenue
    FROM dated WHERE region IS NOT NULL GROUP BY region
), top AS (
    SELECT region AS top_region FROM regions
    ORDER BY revenue DESC, region COLLATE "C" LIMIT 1
)
SELECT max(order_day) AS report_date,
       coalesce(sum(clean_amount), 0.0) AS total_revenue,
       count(*) AS total_orders,
       CASE WHEN count(clean_amount) > 0
            THEN coalesce(sum(clean_amount), 0.0) / count(clean_amount) END AS avg_order_value,
       count(DISTINCT sales_rep) AS active_reps,
       (SELECT top_region FROM top) AS top_region
FROM dated
