-- Per staging load that passes the gate, rep facts over that load's rows.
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
)
SELECT _load_id, sales_rep, region, order_day AS order_date,
       coalesce(sum(clean_amount), 0.0) AS total_amount,
       count(order_id) AS order_count
FROM dated JOIN passing USING (_load_id)
WHERE sales_rep IS NOT NULL AND region IS NOT NULL AND order_day IS NOT NULL
GROUP BY _load_id, sales_rep, region, order_day
