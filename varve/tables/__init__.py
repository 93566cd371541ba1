"""Table storage: month-partitioned folders and versioned Parquet tables."""
