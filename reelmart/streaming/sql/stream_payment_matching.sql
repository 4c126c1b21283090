SELECT rental_id, count(payment_id) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid_amount,
       CASE WHEN count(inventory_id) = 0 THEN 'no_rental' WHEN paid_amount > 0 THEN 'paid' ELSE 'unpaid' END AS status
FROM rentals FULL JOIN (SELECT * FROM payments WHERE rental_id IS NOT NULL) USING (rental_id)
GROUP BY rental_id
