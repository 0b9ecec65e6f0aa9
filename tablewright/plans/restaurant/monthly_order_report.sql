SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS orders,
  count(*) FILTER (WHERE lower(strip_accents(o.status)) = 'concluido') AS completed,
  count(*) FILTER (WHERE lower(strip_accents(o.status)) = 'pendente') AS pending,
  count(*) FILTER (WHERE o.status IS NULL) AS cancelled,
  count(*) FILTER (WHERE o.status IS NOT NULL AND lower(strip_accents(o.status)) NOT IN ('concluido', 'pendente')) AS other,
  coalesce(sum(o.quantity * p.price), 0) AS value
FROM restaurant_orders o LEFT JOIN menu_products p ON p.product_id = o.product_id
GROUP BY 1
