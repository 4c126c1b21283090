SELECT 'src_rental' AS table_name, 'rental_id' AS column_name, 'unique' AS rule,
       count(*) - count(DISTINCT rental_id) AS violations FROM src_rental
UNION ALL SELECT 'src_payment', 'payment_id', 'unique', count(*) - count(DISTINCT payment_id) FROM src_payment
UNION ALL SELECT 'src_customer', 'customer_id', 'unique', count(*) - count(DISTINCT customer_id) FROM src_customer
UNION ALL SELECT 'src_rental', 'rental_date', 'not_null', count(*) FROM src_rental WHERE rental_date IS NULL
UNION ALL SELECT 'src_payment', 'amount', 'not_null', count(*) FROM src_payment WHERE amount IS NULL
UNION ALL SELECT 'src_rental', 'rental_date', 'calendar', count(*) FROM src_rental
    WHERE year(rental_date) NOT BETWEEN 2005 AND 2010
UNION ALL SELECT 'src_rental', 'return_date', 'calendar', count(*) FROM src_rental
    WHERE year(return_date) NOT BETWEEN 2005 AND 2010
UNION ALL SELECT 'src_payment', 'payment_date', 'calendar', count(*) FROM src_payment
    WHERE year(payment_date) NOT BETWEEN 2005 AND 2010
UNION ALL SELECT 'src_address', 'address', 'width', count(*) FROM src_address WHERE length(address) > 50
UNION ALL SELECT 'src_address', 'address2', 'width', count(*) FROM src_address WHERE length(address2) > 50
UNION ALL SELECT 'src_address', 'district', 'width', count(*) FROM src_address WHERE length(district) > 20
UNION ALL SELECT 'src_address', 'postal_code', 'width', count(*) FROM src_address WHERE length(postal_code) > 10
UNION ALL SELECT 'src_address', 'phone', 'width', count(*) FROM src_address WHERE length(phone) > 20
UNION ALL SELECT 'src_customer', 'first_name', 'width', count(*) FROM src_customer WHERE length(first_name) > 45
UNION ALL SELECT 'src_customer', 'last_name', 'width', count(*) FROM src_customer WHERE length(last_name) > 45
UNION ALL SELECT 'src_customer', 'email', 'width', count(*) FROM src_customer WHERE length(email) > 50
UNION ALL SELECT 'src_film', 'title', 'width', count(*) FROM src_film WHERE length(title) > 128
UNION ALL SELECT 'src_payment', 'amount', 'range', count(*) FROM src_payment WHERE abs(amount) > 999.99
UNION ALL SELECT 'src_film', 'rental_rate', 'range', count(*) FROM src_film WHERE abs(rental_rate) > 99.99
UNION ALL SELECT 'src_film', 'replacement_cost', 'range', count(*) FROM src_film WHERE abs(replacement_cost) > 999.99
