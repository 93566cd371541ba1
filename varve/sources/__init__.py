"""Data sources: the source database, file extracts and literal rows."""
