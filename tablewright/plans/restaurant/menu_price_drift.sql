SELECT o.product_id, p.price AS menu_price, count(*) AS orders,
       count(*) FILTER (WHERE o.price IS DISTINCT FROM p.price) AS drifted_orders,
       min(o.price) AS min_stored_price, max(o.price) AS max_stored_price
FROM restaurant_orders o JOIN menu_products p ON p.product_id = o.product_id
WHERE o.product_id IS NOT NULL AND o.price IS NOT NULL
GROUP BY o.product_id, p.price
