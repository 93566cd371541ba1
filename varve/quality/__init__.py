"""Data quality checks for tables and their loads."""
