"""Data quality checks for the landed responses, the catalog and the recipient list."""
