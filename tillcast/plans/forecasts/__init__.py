"""Forecasts from the latest saved model."""
