"""Sales reports on orders and order lines deduplicated to their latest versions."""
