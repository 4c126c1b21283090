WITH founded AS (
    SELECT address_id,
           min({'second_load': last_update >= '2010-01-01', 'id': address_id}) OVER (PARTITION BY location_key)
               AS founder
    FROM located_addresses
)
SELECT address_id, dense_rank() OVER (ORDER BY founder) AS location_key, address_id = founder.id AS created_location
FROM founded
