"""Where rows come from and go to: landed Parquet, databases, text extracts and published tables."""
