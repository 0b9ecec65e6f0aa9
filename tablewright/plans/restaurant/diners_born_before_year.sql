SELECT diner_id, name, phone, birth_date FROM diners WHERE birth_date < DATE '1985-01-01'
