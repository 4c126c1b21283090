SELECT * FROM store_totals
ORDER BY total_revenue DESC, store_id
