SELECT DISTINCT location_key, address, address2, district, city, country, postal_code, phone FROM located_addresses
