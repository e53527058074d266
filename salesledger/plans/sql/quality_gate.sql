-- The quality gate over the whole source table.
WITH counts AS (
    SELECT count(*) AS row_count,
           count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amounts,
           count(*) FILTER (WHERE amount < 0) AS negative_amounts,
           count(*) - count(DISTINCT coalesce(CAST(order_id AS VARCHAR), 'null'))
               AS duplicate_ids
    FROM source_orders
)
SELECT row_count, null_amounts, negative_amounts, duplicate_ids,
       row_count > 0 AND null_amounts = 0 AND negative_amounts = 0 AND duplicate_ids = 0
           AS passed,
       CASE WHEN row_count = 0 THEN 'no rows to validate'
            ELSE nullif(concat_ws('; ',
                CASE WHEN null_amounts > 0 THEN 'null values in amount' END,
                CASE WHEN negative_amounts > 0 THEN 'negative values in amount' END,
                CASE WHEN duplicate_ids > 0 THEN 'duplicate order_id values' END), '')
       END AS problems
FROM counts
