SELECT staff_id, name, role, salary, CASE WHEN salary > 3000.00 THEN 'Acima da média' ELSE 'Abaixo da média' END AS band FROM staff
