"""Descriptive reports on features, churn and listening that do not require a model."""
