"""Forecasting, risk scoring and planning models, using Spark for features and MLlib for training."""
