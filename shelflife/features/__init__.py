"""Exit labels and predictors, with one row per third-party SKU."""
