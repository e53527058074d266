-- Revenue per region text beside the roster home region with the same loose key
-- (accents folded, surrounding spaces removed, lower case).
WITH per_text AS (
    SELECT region, count(*) AS orders,
           coalesce(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END), 0.0) AS revenue
    FROM source_orders WHERE region IS NOT NULL GROUP BY region
), canonical AS (
    SELECT DISTINCT home_region AS canonical_region FROM rep_roster
    WHERE home_region IS NOT NULL
)
SELECT p.region, c.canonical_region,
       coalesce(p.region <> c.canonical_region, true) AS is_variant,
       p.orders, p.revenue
FROM per_text p LEFT JOIN canonical c
  ON lower(trim(strip_accents(p.region), ' ')) = lower(trim(strip_accents(c.canonical_region), ' '))
