-- Per staging load that passes the gate, the KPI row over that load's rows.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS clean_amount FROM staged_orders
), passing AS (
    SELECT _load_id FROM dated GROUP BY _load_id
    HAVING count(*) > 0
           AND count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) = 0
           AND count(*) FILTER (WHERE amount < 0) = 0
           AND count(*) = count(DISTINCT coalesce(CAST(order_id AS VARCHAR), 'null'))
), regions AS (
    SELECT _load_id, region,
           row_number() OVER (PARTITION BY _load_id
                              ORDER BY coalesce(sum(clean_amount), 0.0) DESC,
                                       region COLLATE "C") AS rank
    FROM dated WHERE region IS NOT NULL GROUP BY _load_id, region
)
SELECT d._load_id,
       max(order_day) AS report_date,
       coalesce(sum(clean_amount), 0.0) AS total_revenue,
       count(*) AS total_orders,
       CASE WHEN count(clean_amount) > 0
            THEN coalesce(sum(clean_amount), 0.0) / count(clean_amount) END AS avg_order_value,
       count(DISTINCT sales_rep) AS active_reps,
       any_value(r.region) AS top_region
FROM dated d
JOIN passing p USING (_load_id)
LEFT JOIN (SELECT _load_id, region FROM regions WHERE rank = 1) r USING (_load_id)
GROUP BY d._load_id
