"""Prediction and forecasting models trained on the fact table with Spark aggregations and MLlib."""
