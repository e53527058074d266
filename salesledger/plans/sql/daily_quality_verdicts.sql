-- The quality gate run on each order day's rows alone.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day FROM source_orders
), counts AS (
    SELECT order_day, count(*) AS row_count,
           count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amounts,
           count(*) FILTER (WHERE amount < 0) AS negative_amounts,
           count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), 'null'))
               AS duplicate_ids
    FROM dated WHERE order_day IS NOT NULL GROUP BY order_day
)
SELECT order_day, row_count, null_amounts, negative_amounts, duplicate_ids,
       null_amounts = 0 AND negative_amounts = 0 AND duplicate_ids = 0 AS passed,
       nullif(concat_ws('; ',
           CASE WHEN null_amounts > 0 THEN 'null values in amount' END,
           CASE WHEN negative_amounts > 0 THEN 'negative values in amount' END,
           CASE WHEN duplicate_ids > 0 THEN 'duplicate order_id values' END), '') AS problems
FROM counts
