"""Models fitted on the sales data."""
