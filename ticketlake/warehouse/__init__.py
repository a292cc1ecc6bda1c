"""Star schema with a staging view, five dimension tables and the ticket fact table."""
