"""Descriptive demand statistics that require no trained model."""
