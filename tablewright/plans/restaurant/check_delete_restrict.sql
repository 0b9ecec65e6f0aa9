SELECT s.staff_id, count(*) AS n_orders FROM staff s JOIN restaurant_orders o ON o.staff_id = s.staff_id WHERE s.tax_id IS NOT NULL GROUP BY s.staff_id
