"""Machine learning models. Each predictive model includes evaluation metrics on held-out data."""
