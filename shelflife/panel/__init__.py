"""Build the balanced SKU-by-day panel from the raw catalogue, orders and clicks."""
