SELECT 'staff' AS table_name, 'tax_id' AS column_name, staff_id AS row_id, tax_id AS value FROM staff WHERE tax_id IS NOT NULL AND lower(strip_accents(tax_id)) IN (SELECT lower(strip_accents(tax_id)) FROM staff WHERE tax_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'staff' AS table_name, 'email' AS column_name, staff_id AS row_id, email AS value FROM staff WHERE email IS NOT NULL AND lower(strip_accents(email)) IN (SELECT lower(strip_accents(email)) FROM staff WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'diners' AS table_name, 'tax_id' AS column_name, diner_id AS row_id, tax_id AS value FROM diners WHERE tax_id IS NOT NULL AND lower(strip_accents(tax_id)) IN (SELECT lower(strip_accents(tax_id)) FROM diners WHERE tax_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'diners' AS table_name, 'email' AS column_name, diner_id AS row_id, email AS value FROM diners WHERE email IS NOT NULL AND lower(strip_accents(email)) IN (SELECT lower(strip_accents(email)) FROM diners WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
