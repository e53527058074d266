-- Every source row as stored, in the six declared columns.
SELECT CAST(order_id AS BIGINT) AS order_id, CAST(sales_rep AS VARCHAR) AS sales_rep,
       CAST(region AS VARCHAR) AS region, CAST(product AS VARCHAR) AS product,
       CAST(amount AS DOUBLE) AS amount, CAST(order_date AS VARCHAR) AS order_date
FROM source_orders
