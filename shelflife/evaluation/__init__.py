"""Classification metrics and model comparison, computed from prediction tables."""
