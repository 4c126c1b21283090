"""Star schema table definitions and the lazy query plans that derive the tables from the sources."""
