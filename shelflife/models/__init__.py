"""Models that predict third-party SKU exits: preprocessing, training, tuning and explainability."""
