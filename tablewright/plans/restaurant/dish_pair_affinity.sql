WITH o AS (SELECT DISTINCT diner_id, product_id FROM restaurant_orders WHERE diner_id IS NOT NULL AND product_id IN (SELECT product_id FROM menu_products)),
s AS (SELECT product_id, count(*) AS n FROM o GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS diners_both,
  count(*)::double * (SELECT count(DISTINCT diner_id) FROM o) / (any_value(sa.n)::double * any_value(sb.n)) AS lift
FROM o x JOIN o y ON x.diner_id = y.diner_id AND x.product_id < y.product_id
JOIN s sa ON sa.product_id = x.product_id JOIN s sb ON sb.product_id = y.product_id GROUP BY 1, 2
