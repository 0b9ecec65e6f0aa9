WITH priced AS (
  SELECT m.category, CAST(date_trunc('month', o.order_date) AS DATE) AS month, o.staff_id, coalesce(o.quantity * m.price, 0) AS value
  FROM restaurant_orders o JOIN menu_products m USING (product_id))
SELECT grouping(category) = 0 AS by_category, grouping(month) = 0 AS by_month, grouping(staff_id) = 0 AS by_staff,
       category, month, staff_id, count(*) AS orders, sum(value) AS value
FROM priced GROUP BY CUBE (category, month, staff_id)
