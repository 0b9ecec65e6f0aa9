SELECT order_id, order_date, diner_name, staff_name, product_name, quantity, unit_price FROM (
SELECT o.order_id, o.order_date, d.name AS diner_name, d.email AS diner_email, s.name AS staff_name,
       p.name AS product_name, o.quantity, p.price AS unit_price, o.quantity * p.price AS order_total
FROM restaurant_orders o
JOIN diners d ON o.diner_id = d.diner_id
JOIN staff s ON o.staff_id = s.staff_id
JOIN menu_products p ON o.product_id = p.product_id
)
