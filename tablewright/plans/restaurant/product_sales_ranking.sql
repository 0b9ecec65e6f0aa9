WITH u AS (SELECT product_id, sum(quantity) AS units FROM restaurant_orders WHERE product_id IS NOT NULL GROUP BY product_id),
r AS (SELECT p.product_id, p.category, CAST(coalesce(u.units, 0) AS BIGINT) AS units, coalesce(u.units, 0) * p.price AS revenue
      FROM menu_products p LEFT JOIN u ON u.product_id = p.product_id)
SELECT product_id, category, units, revenue,
       CAST(rank() OVER (PARTITION BY lower(strip_accents(category)) ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM r
