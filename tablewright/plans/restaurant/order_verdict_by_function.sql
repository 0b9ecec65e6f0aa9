WITH summary AS (
SELECT o.order_id, o.order_date, d.name AS diner_name, d.email AS diner_email, s.name AS staff_name,
       p.name AS product_name, o.quantity, p.price AS unit_price, o.quantity * p.price AS order_total
FROM restaurant_orders o
JOIN diners d ON o.diner_id = d.diner_id
JOIN staff s ON o.staff_id = s.staff_id
JOIN menu_products p ON o.product_id = p.product_id
),
cents AS (SELECT sum(CAST(order_total * 100 AS HUGEINT)) AS s, count(order_total) AS n FROM summary),
mean AS (SELECT CASE WHEN n > 0 THEN (2 * s + n) // (2 * n) END AS mean_cents FROM cents)
SELECT o.order_id,
       CASE WHEN sm.order_total * 100 > mean.mean_cents THEN 'Acima da média'
            WHEN sm.order_total * 100 < mean.mean_cents THEN 'Abaixo da média'
            ELSE 'Na média' END AS verdict
FROM restaurant_orders o LEFT JOIN summary sm ON sm.order_id = o.order_id CROSS JOIN mean
