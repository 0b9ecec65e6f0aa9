SELECT p.product_id, count(d.detail_id) AS matches,
       CASE WHEN count(d.detail_id) = 1 THEN min(d.ingredients) END AS ingredients
FROM menu_products p LEFT JOIN menu_details d ON d.product_id = p.product_id
GROUP BY p.product_id
