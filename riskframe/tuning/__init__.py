"""Hyperparameter tuning for gradient-boosted trees. Each trial runs cross-validation on Spark."""
