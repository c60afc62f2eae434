"""Classifiers, hyperparameter tuning, and persisted risk models."""
