SELECT address_id, coalesce(address2, '') AS address2,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(city, ' '), ' ')], ' ') AS city,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(country, ' '), ' ')], ' ') AS country
FROM addresses
