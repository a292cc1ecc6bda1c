"""Spark ML models that are trained on historical tickets and make predictions for new ones."""
