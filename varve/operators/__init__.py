"""Skew-tolerant DataFrame operators that are independent of the sales domain and storage layout."""
