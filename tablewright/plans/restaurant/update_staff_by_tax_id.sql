SELECT staff_id, name, tax_id, birth_date, address, phone, email,
  CASE WHEN tax_id = (SELECT min(tax_id) FROM staff WHERE staff_id = 4) THEN 'Garçonete' ELSE role END AS role,
  CASE WHEN tax_id = (SELECT min(tax_id) FROM staff WHERE staff_id = 4) THEN CAST(2700.00 AS DECIMAL(12,2)) ELSE salary END AS salary,
  hired_on FROM staff
