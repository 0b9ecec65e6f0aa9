SELECT diner_id, name, tax_id, birth_date, address, phone, email, registered_on FROM diners WHERE starts_with(lower(strip_accents(name)), 'c')
