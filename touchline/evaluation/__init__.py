"""Forecast evaluation metrics and hyperparameter search reports."""
