"""Distributed model training, validation and hyperparameter tuning."""
