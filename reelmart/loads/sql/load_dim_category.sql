SELECT category_key, category_id, category_name FROM categories
UNION ALL SELECT count(*) + 1, -1, 'Uncategorized' FROM categories
