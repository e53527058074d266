-- Revenue, orders and rank in the home region per month and rostered rep; names match exactly or,
-- if only one rep fits, without regard to case and outer spaces.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
    END AS order_day, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS clean_amount
    FROM source_orders
), owned AS (
    SELECT CAST(date_trunc('month', order_day) AS DATE) AS month, clean_amount,
           coalesce(exact.sales_rep, loose.sales_rep) AS rep
    FROM dated LEFT JOIN rep_roster AS exact ON exact.sales_rep = dated.sales_rep
    LEFT JOIN (SELECT lower(trim(sales_rep, ' ')) AS name, min(sales_rep) AS sales_rep
               FROM rep_roster GROUP BY name HAVING count(*) = 1) AS loose
           ON loose.name = lower(trim(dated.sales_rep, ' '))
    WHERE order_day IS NOT NULL
), totals AS (
    SELECT months.month, r.sales_rep, r.home_region, coalesce(sum(clean_amount), 0.0) AS revenue, count(rep) AS orders
    FROM (SELECT DISTINCT month FROM owned) AS months CROSS JOIN rep_roster AS r
    LEFT JOIN owned ON owned.month = months.month AND owned.rep = r.sales_rep
    GROUP BY months.month, r.sales_rep, r.home_region
)
SELECT month, sales_rep, home_region, revenue, orders,
       rank() OVER (PARTITION BY month, home_region ORDER BY round(revenue * 100) DESC) AS region_rank
FROM totals
UNION ALL
SELECT month, NULL, NULL, coalesce(sum(clean_amount), 0.0), count(*), NULL
FROM owned WHERE rep IS NULL GROUP BY month
