"""Lake layer definitions and the loads that populate them."""
