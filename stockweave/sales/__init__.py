"""Sales reports. Duplicate order lines and returns are included unless a report states otherwise."""
