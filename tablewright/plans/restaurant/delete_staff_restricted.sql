SELECT staff_id, name, tax_id, birth_date, address, phone, email, role, salary, hired_on FROM staff s WHERE s.tax_id IS NULL OR EXISTS (SELECT 1 FROM restaurant_orders o WHERE o.staff_id = s.staff_id)
